"""Fixed vocabularies of South African retail payments and the fraud model.

These values must match the upstream data contracts exactly (case and
spelling matter), so they are written out in their declared order.
"""

from __future__ import annotations

# Bank names as they appear in account records, in declared order.
BANKS = [
    "capitec", "fnb", "nedbank", "standard_bank", "absa",
    "tymebank", "discovery", "african_bank",
]

# Universal branch code of each bank, used in EFT routing.
BRANCH_CODES = {
    "capitec": "470010",
    "fnb": "250655",
    "nedbank": "198765",
    "standard_bank": "051001",
    "absa": "632005",
    "tymebank": "678910",
    "discovery": "679000",
    "african_bank": "430000",
}

# Province codes, in declared order.
PROVINCES = ["GP", "WC", "KZN", "EC", "LP", "MP", "NW", "FS", "NC"]

# Payment rails, in declared order.
RAILS = ["PAYSHAP", "EFT", "CARD_CNP", "CARD_PRESENT", "ATM", "MOBILE_APP", "CASH_DEPOSIT"]

# Fraud types, in declared order.
FRAUD_TYPES = [
    "SIM_SWAP", "FRAUD_RING", "ACCOUNT_TAKEOVER", "APP_FRAUD",
    "CARD_NOT_PRESENT", "IDENTITY_THEFT",
]

# Merchant categories, in declared order.
CATEGORIES = [
    "spaza_shop", "grocery", "fuel", "taxi", "restaurant", "clothing",
    "electronics", "pharmacy", "utilities", "gambling", "crypto_exchange",
    "peer_transfer", "salary", "unknown",
]

# Alert severities, lowest first.
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]

# Banks folded into a larger bank's shard for per-bank training.
SHARD_FOLDS = {"tymebank": "capitec", "discovery": "fnb", "african_bank": "nedbank"}

# Numeric model inputs, in model order; one-hot columns follow them.
NUMERIC_FEATURES = [
    "time_since_sim_swap_minutes", "is_loadshedding_coincident", "device_changed",
    "new_device_first_tx", "velocity_1h", "velocity_spike_ratio", "province_mismatch",
    "amount_zar", "amount_to_balance_ratio", "log_amount", "loadshedding_active",
    "loadshedding_stage", "hour_of_day", "is_weekend",
]

RAIL_FEATURES = ["payment_rail_" + r for r in sorted(RAILS)]
CATEGORY_FEATURES = ["merchant_category_" + c for c in sorted(CATEGORIES) if c != "salary"]

# The 34 ordered model inputs.
MODEL_FEATURES = NUMERIC_FEATURES + RAIL_FEATURES + CATEGORY_FEATURES

# Decision thresholds of the ensemble score.
BLOCK_THRESHOLD = 0.7
STEP_UP_THRESHOLD = 0.3
CRITICAL_THRESHOLD = 0.9

# Blend weights of tree and graph scores.
TREE_WEIGHT = 0.6
GRAPH_WEIGHT = 0.4

# Trailing velocity windows in seconds.
VELOCITY_WINDOWS = {"5min": 300, "1hr": 3600, "24hr": 86400, "7day": 604800}

# Regulatory thresholds in rand.
CASH_REPORT_LIMIT = 24999
STRUCTURING_TOTAL = 20000
PAYSHAP_SINGLE_LIMIT = 3000
PAYSHAP_DAILY_LIMIT = 5000
EFT_DAILY_LIMIT = 25000
