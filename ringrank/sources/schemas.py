"""Declared schemas of the input tables. All timestamps are local time, without a time zone."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_CALL_FIELDS = {
    "call_id": _ID,
    "client_id": _ID,
    "phone": _TEXT,
    "call_ts": _TIME,
    "connected": _INT,
    "connected_secs": _INT,
    "process_type_id": _ID,
    "campaign_id": _ID,
    "mailing_id": _ID,
}

CALL_COLUMNS = tuple(_CALL_FIELDS)

SCHEMAS = {
    "call_log": _schema(**_CALL_FIELDS),
    "aux_config": _schema(record_id=_ID, field_id=_INT),
    "client_register": _schema(client_id=_ID, client_code=_TEXT),
    "call_feed": _schema(
        change_id=_ID, change_kind=_TEXT, changed_ts=_TIME, **_CALL_FIELDS
    ),
    "call_extract": _schema(line_id=_ID, file_name=_TEXT, raw_line=_TEXT),
    "aux_config_history": _schema(
        edit_id=_ID, record_id=_ID, field_id=_INT, changed_ts=_TIME, is_active=_INT
    ),
    "campaigns": _schema(campaign_id=_ID, campaign_name=_TEXT, capacity_level=_TEXT),
    "mailing_entries": _schema(
        mailing_id=_ID, campaign_id=_ID, client_id=_ID, phone=_TEXT, loaded_ts=_TIME
    ),
    "product_propensity": _schema(
        client_id=_ID, product=_TEXT, propensity=DoubleType(), scored_ts=_TIME
    ),
    "message_log": _schema(
        message_id=_ID,
        client_id=_ID,
        phone=_TEXT,
        sent_ts=_TIME,
        channel=_TEXT,
        delivery_status=_TEXT,
        campaign_id=_ID,
    ),
    "trial_arms": _schema(client_id=_ID, arm=_TEXT, assigned_ts=_TIME),
}
