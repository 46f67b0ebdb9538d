"""Default vocabulary of the exports; every operator takes these as parameters."""

STAFF_PLAN = "staff"
WEEKDAY_PLANS = ("five_day_individual", "five_day_family")
ERRONEOUS_REASON = "erroneous"

STATUS_CLOSED = "closed"
STATUS_ACTIVE = "active"
STATUS_NOT_STARTED = "not_started"
RENEWING_TYPES = ("renewal", "update")

KIND_PRIMARY = "primary"
KIND_INDIVIDUAL = "individual"

MARITAL_MARRIED = "married"
MARITAL_SINGLE = "single"
MARITAL_UNSPECIFIED = "unspecified"

SENTINEL_EXIT_CLOCK = "23:59:59.000000"
OTHERS = "Others"

# The categorical contract columns the level statistics and encoders use.
CATEGORICAL_FEATURES = ("plan", "member_kind", "contract_type", "status", "gender", "lead_source")
# The columns the saved scorecard is applied over.
SCORECARD_FEATURES = ("plan", "gender", "contract_type")
