"""Code lists and constants for catch sampling."""

from decimal import Decimal
from typing import NamedTuple


class Scope(NamedTuple):
    """The unit for planning, reporting and rerunning sampling, identified by user-facing codes."""

    run_year: int
    fishery_code: str
    species_code: str


# Columns that identify a stratum's scope.
SCOPE = ("run_year", "fishery_id", "species_id")

# Stratum categories. Categories 3 to 5 are counted but never expanded.
SAMPLED_CATCH = 1
VOLUNTARY_RETURNS = 2
ADJUSTED_CATEGORIES = (SAMPLED_CATCH, VOLUNTARY_RETURNS)

# Codes of the sport fisheries where anglers return tags voluntarily.
AWARENESS_FISHERIES = ("42", "44", "45", "47", "49")

# Fishery codes used for escapement counts at hatcheries and on spawning grounds.
ESCAPEMENT_FISHERIES = ("61", "62", "63", "64", "71", "72", "73", "74")

# Result types: the outcome of tag processing for a recovered fish.
DECODED = 1
NO_TAG = 2
TAG_LOST = 3
UNREADABLE = 4
DISCREPANCY = 7
NO_SNOUT = 8
BLANK_WIRE = 9

# Result types of the fish that reached each stage of lab processing.
COUNTED_TYPES = (
    DECODED,
    NO_TAG,
    TAG_LOST,
    UNREADABLE,
    DISCREPANCY,
    NO_SNOUT,
    BLANK_WIRE,
)
SNOUT_RECEIVED = (DECODED, NO_TAG, TAG_LOST, UNREADABLE, DISCREPANCY, BLANK_WIRE)
TAG_EXTRACTED = (DECODED, UNREADABLE, DISCREPANCY, BLANK_WIRE)
TAG_READ = (DECODED, DISCREPANCY, BLANK_WIRE)

# For each loss type, the result types that passed that stage and are scaled up to offset the loss.
RETAINED_TYPES_BY_LOSS = {
    NO_SNOUT: SNOUT_RECEIVED,
    TAG_LOST: TAG_EXTRACTED,
    UNREADABLE: TAG_READ,
}

# Sort key for a recovery's entries. The entry with the highest key is the current one.
ENTRY_ORDER = ("create_datetime", "result_type_code", "expansion_id", "tag_code")

# Tag detection outcome under which recovered fish are recorded.
TAG_DETECTED = 1

# Adipose clip statuses.
CLIPPED = 1
NOT_CLIPPED = 2
CLIP_UNKNOWN = 3
UNDETERMINABLE = 4

# LIKE patterns that match the external mark codes of each status.
MARK_PATTERNS = {
    CLIPPED: "5%",
    NOT_CLIPPED: "0%",
    CLIP_UNKNOWN: "9%",
    UNDETERMINABLE: "UNDT",
}

# Maximum plausible fish length. Larger values were entered in millimetres.
MAX_FISH_LENGTH_CM = 200

# Upper limit for published expansion factors.
FACTOR_CAP = Decimal("9999.00")

# Column names for wide-format DataFrames with one column per code.
TYPE_COLUMNS = {code: f"t{code}" for code in COUNTED_TYPES}
ADJUSTMENT_COLUMNS = {code: f"adj{code}" for code in RETAINED_TYPES_BY_LOSS}
CLIP_COLUMNS = {
    CLIPPED: "clipped",
    NOT_CLIPPED: "not_clipped",
    CLIP_UNKNOWN: "clip_unknown",
    UNDETERMINABLE: "undeterminable",
}
