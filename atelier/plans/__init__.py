"""The warehouse store and the batch jobs: loads, refresh, rebuild and replay."""
