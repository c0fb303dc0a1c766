"""Account history derived from the creditor's daily snapshots."""
