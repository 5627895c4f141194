"""Named reports, SQL entry points and end-to-end jobs."""
