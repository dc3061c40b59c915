"""End-to-end jobs, and one query function per result taking (spark, root)."""
