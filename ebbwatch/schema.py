"""Constants shared by all jobs: the event schema, page names and model features."""

# The twelve event columns used by the jobs, with their source data types.
EVENT_COLUMNS = {
    "auth": "string",
    "gender": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "page": "string",
    "session_id": "bigint",
    "song": "string",
    "status": "bigint",
    "ts": "bigint",
    "user_agent": "string",
    "user_id": "string",
}

# Values of `page` that the jobs filter on. Matching is case- and whitespace-sensitive.
PLAY = "NextSong"
THUMBS_UP = "Thumbs Up"
THUMBS_DOWN = "Thumbs Down"
ADVERT = "Roll Advert"
ERROR = "Error"
CANCELLATION = "Cancellation Confirmation"
DOWNGRADE = "Submit Downgrade"
CHURN_PAGES = (CANCELLATION, DOWNGRADE)

# Maps each per-user engagement count column to the page it counts.
ACTION_PAGES = {
    "saved_settings": "Save Settings",
    "num_songs": PLAY,
    "thumbs_up": THUMBS_UP,
    "num_advertisement": ADVERT,
    "thumbs_down": THUMBS_DOWN,
    "playlist_added": "Add to Playlist",
    "friend_added": "Add Friend",
    "errors_pages": ERROR,
}
ACTIONS = tuple(ACTION_PAGES)

# The event model's features, in vector order: six event-level, then nine user-level.
CATEGORY_FIELDS = ("gender", "level", "os", "browser")
EVENT_FEATURES = (*(f"{field}_int" for field in CATEGORY_FIELDS), "day_of_week", "hour")
USER_FEATURES = (*ACTIONS, "songs_persession")
FEATURES = (*EVENT_FEATURES, *USER_FEATURES)

# Placeholders for missing values.
UNKNOWN_GENDER = "U"
UNDEFINED = "Undefined"

# Default random seed for sampling, train/test splits, cross-validation and model training.
SEED = 1234
