"""Independent DuckDB reference SQL for the morning run log, used by the tests."""

from dunlake.plans.archive.sql import NEW_ACCOUNTS
from dunlake.plans.assignment.sql import ASSIGNMENT_BASE, REPAIRED_LINES, VALID_LINES
from dunlake.plans.campaigns.sql import EMAIL_CAMPAIGN, IVR_CAMPAIGN, SMS_CAMPAIGN

MORNING_RUN_RESTART = f"""
SELECT 1 AS step_no, 'assignment_base' AS job, 1 AS attempt, count(*) AS n_rows FROM ({ASSIGNMENT_BASE})
UNION ALL SELECT 2, 'valid_lines', 1, count(*) FROM ({VALID_LINES})
UNION ALL SELECT 3, 'repaired_lines', 1, count(*) FROM ({REPAIRED_LINES})
UNION ALL SELECT 4, 'new_accounts', 2, count(*) FROM ({NEW_ACCOUNTS})
UNION ALL SELECT 5, 'sms_campaign', 2, count(*) FROM ({SMS_CAMPAIGN})
UNION ALL SELECT 6, 'email_campaign', 2, count(*) FROM ({EMAIL_CAMPAIGN})
UNION ALL SELECT 7, 'ivr_campaign', 2, count(*) FROM ({IVR_CAMPAIGN})"""
