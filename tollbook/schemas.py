"""Table schemas, declared as mappings of column names to Spark types."""

from collections.abc import Mapping

CALL_RECORD = {
    "id": "bigint",
    "sid": "string",
    "un": "string",
    "an": "string",
    "bn": "string",
    "dir": "smallint",
    "type": "smallint",
    "starttime": "timestamp_ntz",
    "duration": "bigint",
    "waitdur": "bigint",
    "ivrdur": "bigint",
    "recdur": "bigint",
    "subtype": "int",
    "handlerid": "bigint",
    "result": "int",
    "tag2": "string",
    "log": "string",
    "loaded_at": "timestamp_ntz",
}

# The fields of a billing line, in output order.
BILLED_RECORD = {
    "id": "bigint",
    "sid": "string",
    "un": "string",
    "an": "string",
    "bn": "string",
    "dir": "smallint",
    "type": "smallint",
    "starttime": "timestamp_ntz",
    "duration": "bigint",
    "ivrdur": "bigint",
    "recdur": "bigint",
    "subtype": "int",
    "handlerid": "bigint",
    "tag": "string",
    "region": "string",
    "src_ip": "string",
    "src_port": "string",
    "dst_ip": "string",
    "dst_port": "string",
}

POOL_RECORD = {**BILLED_RECORD, "exp": "int"}

TABLES = {
    "cdr": CALL_RECORD,
    "cdr_pool": POOL_RECORD,
    "resourcehandlers": {"id": "bigint", "export_flag": "int"},
    "un_data": {"phone": "string", "un": "string", "contract": "string"},
    "quotas": {
        "un": "string",
        "group_id": "string",
        "balance": "int",
        "on_limit": "string",
        "off_limit": "string",
    },
    "quota_grants": {
        "grant_id": "bigint",
        "un": "string",
        "group_id": "string",
        "granted_at": "timestamp_ntz",
        "grant_kind": "string",
        "amount": "int",
        "on_limit": "string",
        "off_limit": "string",
    },
    "billing_archive": {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "written_at": "timestamp_ntz",
    },
    "number_plan": {"prefix": "string", "zone_name": "string", "group_id": "string"},
    "fraud_labels": {"phone": "string", "is_fraud": "int"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
