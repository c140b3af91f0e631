"""Key columns, reference codes and status codes shared by the jobs and reports."""

from dataclasses import dataclass
from datetime import datetime

MATCHED = "scan_matched"
UNMATCHED = "scan_unmatched"
FEEDS = [MATCHED, UNMATCHED]

# A resent week has a new submitted_at and is therefore a new delivery.
DELIVERY_KEY = ["submitter", "week_end", "submitted_at"]
STORE_DELIVERY_KEY_COLUMNS = ["submitter", "store_id", "week_end", "submitted_at"]
REPORTING_KEY = [*STORE_DELIVERY_KEY_COLUMNS, "category_id"]
STORE_WEEK_KEY = ["submitter", "store_id", "week_end"]
STORE_CATEGORY_KEY = ["store_id", "category_id"]
FLAG_COLUMNS = ["own_reported", "other_reported"]

# A store's programme statuses, in normal lifecycle order.
SUBMITTED = "S"
ONBOARDING = "O"
TRANSITION = "T"
AUTOMATED = "C"
STATUSES = [SUBMITTED, ONBOARDING, TRANSITION, AUTOMATED]

# Sentinel valid_to value for the current version of a record.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)


@dataclass(frozen=True)
class Codes:
    """Deployment-specific codes that identify the setting, periods, initiatives and attributes."""

    setting_name: str = "SCAN-UNMATCHED-MATERIALID"
    company_code_length: int = 7
    cycle_period: str = "MM"
    quarter_period: str = "QTR"
    incentive_type: str = "00017"
    opt_in_subtype: str = "00015"
    valid_option: str = "Valid"
    status_attribute: str = "00010"
    format_attribute: str = "00003"
    remark_attribute: str = "00021"


DEFAULT_CODES = Codes()
