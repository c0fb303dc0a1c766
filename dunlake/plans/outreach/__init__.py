"""Outreach across all four channels: performance metrics, contact suppression and the daily contact plan."""
