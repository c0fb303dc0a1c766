"""Contact lists and audience sizing reports for SMS, email, dialer and voice-bot campaigns."""
