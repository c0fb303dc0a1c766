"""Run the daily exports as a single resumable job."""
