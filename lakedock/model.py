"""Control table schemas and the constants stored in those tables."""

# File registry states. DELETED is only used in updates, where it removes the row.
REGISTERED = "Registered"
RUNNING = "Running"
READY = "Ready"
FAILED = "Failed"
DISCARDED = "Discarded"
DELETED = "Deleted"

# Preprocessors that convert an entity's files to CSV.
PLAIN = "na"
UNZIP = "unzip"
WORKBOOK = "exceltocsv"
PREPROCESSORS = (PLAIN, UNZIP, WORKBOOK)

# Merge strategies for an entity's target table: slowly changing dimension (SCD) types 1 and 2.
OVERWRITE = "1"
HISTORY = "2"

QUEUE_MESSAGES_SCHEMA = "message_id string, sent_at timestamp_ntz, body string"

FILE_REGISTRY_SCHEMA = """
    id bigint, owner_acc string, bucket string, region string, key_path string, file string,
    file_size bigint, file_ext string, created timestamp_ntz, state string, job_id string,
    last_updated timestamp_ntz
"""

# The archive retains each file's registry metadata. A file is archived again each time it is claimed.
ARCHIVED_COLUMNS = "id owner_acc bucket region key_path file file_size file_ext created last_updated".split()
ARCHIVED_FILES_SCHEMA = (
    f"{FILE_REGISTRY_SCHEMA}, content binary, size bigint, location string"
)

OUTCOME_LOG_SCHEMA = """
    id bigint, owner_acc string, bucket string, key_path string, file string, created timestamp_ntz,
    table_id bigint, outcome string, final_state string, rows_read bigint, error string, clashing_key string,
    job_id string, finished_at timestamp_ntz
"""

STATE_CHANGES_SCHEMA = "change_id bigint, file_id bigint, new_state string, job_id string, changed_at timestamp_ntz"

ENTITY_CATALOG_SCHEMA = """
    table_id bigint, database_nm string, table_nm string, file_pattern string, preproc string,
    scd_type string, header_row boolean, delim_cd string, file_encd string
"""

ATTRIBUTE_CATALOG_SCHEMA = """
    table_id bigint, col_nm string, data_type string, nullable boolean, primary_key_ind boolean,
    scd_col_ind boolean, ordinal_pos int
"""

LANDED_OBJECTS_SCHEMA = "key_path string, bucket string, owner_acc string, last_modified timestamp_ntz, content binary"

# Key columns for stored objects and staged lines, and the sort order of staged lines.
OBJECT_ID = ["bucket", "key_path"]
LINE_ID = ["file_id", "line_no"]
LINE_ORDER = ["arrived_at", *LINE_ID]

# The order in which registered files are claimed and loaded.
ARRIVAL_ORDER = ["created", "id"]
