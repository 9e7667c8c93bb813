"""Business rules for the market data load."""

from dataclasses import dataclass

# Tier labels, and the minimum market cap in USD for the high-cap tier.
HIGHCAP = "highcap"
LOWCAP = "lowcap"
HIGHCAP_THRESHOLD = 1e9

# Target zones for runs that pass or fail the quality rules.
PROCESSED = "processed"
FAILED = "failed"

# Keys required in every market service record; their values may be null.
REQUIRED_KEYS = (
    "id",
    "symbol",
    "current_price",
    "total_volume",
    "price_change_percentage_24h",
)

# Maximum fraction of rows with a null market cap allowed in a published run.
MAX_NULL_CAP_RATE = 0.10

# Number of assets in the top-volume list.
TOP_VOLUME_COUNT = 50


@dataclass(frozen=True)
class Rules:
    """Validation and tiering rules for a load.

    Consumers of the processed zone expect low-cap rows to have null ``subset`` and ``volume_rank``, so
    that is the default; ``label_lowcap`` populates both. ``top_n`` limits each run to its top assets by
    volume before any cleaning, for deliveries that list the whole market.
    """

    highcap_threshold: float = HIGHCAP_THRESHOLD
    required_keys: tuple[str, ...] = REQUIRED_KEYS
    max_null_cap_rate: float = MAX_NULL_CAP_RATE
    label_lowcap: bool = False
    top_n: int | None = None


DEFAULT_RULES = Rules()
