"""Jobs that modify the store or publish outputs. Each commits atomically and is safe to rerun."""
