"""End-to-end jobs: loads into the posting table, migrations and report builds."""
