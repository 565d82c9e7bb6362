"""Runnable jobs of (spark, data_dir): sources wired to operators, and the job catalog."""
