"""Constants defined by the network equipment and the downstream billing system."""

# Record types.
VOICE = 1
SERVICE = 6
SMS = 7

# Record directions, relative to the subscriber.
INCOMING = 0
OUTGOING = 1

# Result code of a completed call, and the handler that is billed regardless of result code.
COMPLETED = 1280
ALWAYS_BILLED_HANDLER = 8

# Export flag of a handler whose traffic is billed.
HANDLER_ENABLED = 1

# Export flags of a pool row.
PENDING = 0
EXPORTED = 1

# The overall quota across all groups, and the group that keeps its own tariff once it is exhausted.
TOTAL_GROUP = "TOTAL"
EXEMPT_GROUP = "MTS"

# Delimiter between the called number and the paying phone in a staged record.
PAYER_SEPARATOR = ":::"

# The trunk prefix, and the minimum length of a number that includes it.
TRUNK_PREFIX = "8"
TRUNK_NUMBER_LENGTH = 11

# Endpoint patterns for a record's log: group 1 captures the address and group 2 the port.
SOURCE_ENDPOINT_PATTERN = r"SRC\|([^,]+),([0-9]+)"
DESTINATION_ENDPOINT_PATTERN = r"DST\|([^,]+),([0-9]+)"

# Billing file format. File names contain the minimum id and the record count.
FILE_NAME_FORMAT = "cdr_%s_%s.txt"
FILE_NAME_PATTERN = r"\Acdr_([0-9]{1,18})_([0-9]{1,18})\.txt\z"
FILE_ENCODING = "windows-1251"
FIELD_SEPARATOR = ";"
LINE_ENDING = "\r\n"
COPY_FOLDER = "copy"
