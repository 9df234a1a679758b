"""Schema definitions for the jobs' input and output tables."""

INPUT_SCHEMAS = {
    "search_log": """
        request_id bigint, dt timestamp, received_at timestamp, database string, source string,
        params map<string, string>,
        http struct<client_ip: string, request_headers: map<string, string>>,
        hits array<struct<title: string>>,
        geocoded_data map<string, string>
    """,
    "search_responses": """
        response_id bigint, term string, language string, synonyms boolean, fetched_at timestamp,
        status int, body string
    """,
    "entities": """
        id string, typ string, snapshot string,
        claims array<struct<
            mainSnak: struct<property: string, dataValue: struct<value: string>>, rank: string>>,
        siteLinks array<struct<site: string, title: string>>
    """,
    "candidate_records": "record_id bigint, file_name string, csv_text string",
    "rater_votes": """
        vote_id bigint, rater_id bigint, term string, language string, result string, score double,
        rating smallint, voted_at timestamp
    """,
    "rated_results": """
        id bigint, searchTerm string, searchTermExactMatchWikidataId string, language string,
        result string, rating tinyint
    """,
    "media_files": """
        page_id bigint, title string, mime string, redirect_to bigint, deleted boolean,
        features array<float>, unsafe boolean
    """,
    "blocked_words": "word string",
}

# A candidate is a search result that has not been rated yet.
CANDIDATE_SCHEMA = (
    "search_id int, term string, language string, result string, score double"
)
CANDIDATE_COLUMNS = ("search_id", "term", "language", "result", "score")

# Composite key of the item a rater votes on: a single result of a single search.
ITEM_KEY = ("term", "language", "result")

# Columns expected by the evaluation tool, after its leading `id` column.
ENTITY_ID_COLUMN = "searchTermExactMatchWikidataId"
JUDGMENT_TEXT_COLUMNS = ("searchTerm", ENTITY_ID_COLUMN, "language", "result")
JUDGMENT_COLUMNS = (*JUDGMENT_TEXT_COLUMNS, "rating")
JUDGMENT_SCHEMA = f"searchTerm string, {ENTITY_ID_COLUMN} string, language string, result string, rating int"
