"""Repair, classify and split the creditor's assignment file, and extract its phone numbers."""
