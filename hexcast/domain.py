"""Names and thresholds shared by all jobs."""

CELL_KEY = "cell_id"
TARGET = "avg_rsrp"

# Feature columns, in the order the cell model expects.
FEATURES = (
    "latitude",
    "longitude",
    "avg_distance_to_nearest_tower",
    "dominant_tower_type_enc",
    "dominant_freq_band_enc",
    "avg_tower_count_within_500m",
    "dominant_network_type_enc",
    "avg_hour_of_day",
    "avg_day_of_week",
    "avg_wifi_rssi",
    "measurement_count",
)

TRAIN = "train"
HOLDOUT = "holdout"
FIT = "fit"
VALIDATION = "validation"
SEED = 42

# Registered model names. Their inputs are, in order: cell measurements, a position and its towers, a single reading.
CELL_MODEL = "cell_rsrp"
SITE_MODEL = "site_rsrp"
READING_MODEL = "reading_rsrp"

NEARBY_RADIUS_M = 500.0
WEAK_SIGNAL_DBM = -100.0
TYPICAL_RSRP_RANGE = (-120.0, -60.0)
