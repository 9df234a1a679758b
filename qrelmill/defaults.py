"""Constants and defaults for the request log, search service, knowledge base and rating tool."""

# Filter values that identify a log row as a user-entered search on the media site.
MEDIA_SITE = "commonswiki"
WEB_SOURCE = "web"
SEARCH_PAGES = ("Special:Search", "Special:MediaSearch")
REFERER_MARKER = "index.php"

# A request is late if its ingestion time lags its event time by more than this.
LATE_SECONDS = 3600

# Terms sampled per collection, hits requested per search, hits per page, and the seed for all sampling.
SAMPLE_TERMS = 1000
TOP_HITS = 50
PAGE_HITS = 12
SEED = 1984

# URL parameters sent with every search: expand synonyms, return JSON, search files only.
SYNONYMS_FLAG = "mediasearch_synonyms"
SEARCH_FLAGS = {SYNONYMS_FLAG: "1", "cirrusDumpResult": "1", "ns6": "1"}

# The knowledge base snapshot, entity type, properties and claim ranks used to extract judgments.
SNAPSHOT = "2021-12-13"
ITEM_TYPE = "item"
IMAGE_PROPERTY = "P18"
INSTANCE_PROPERTY = "P31"
SUBCLASS_PROPERTY = "P279"
PREFERRED = "preferred"
DEPRECATED = "deprecated"
RANK_RATINGS = {PREFERRED: 1, DEPRECATED: -1}

# A site code is a language code followed by a project name with this prefix.
PROJECT_PREFIX = "wik"

# Minimum vote margin for an item to reach consensus.
MIN_LEAD = 2

# Maximum length of a text column in the evaluation table, in code points.
EVALUATION_TEXT_WIDTH = 255
