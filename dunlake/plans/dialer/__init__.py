"""Analysis of the dialer call log and agent time clock: call volume, call outcomes and staffing."""
