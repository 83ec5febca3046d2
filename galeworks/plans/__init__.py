"""End-to-end plans that wire sources, jobs and tables together, and table maintenance."""
