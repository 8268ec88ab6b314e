"""Declared schemas of the raw survey tables, exactly as the application stores them.

Id lists (``recipient_ids``, ``reason_ids``, ``option_ids_N``) and the posted
score are text; typed forms are derived by :mod:`surveyspark.functions.parsing`.
"""

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, T = LongType(), IntegerType(), StringType(), BooleanType(), TimestampType()

RAW_SCHEMAS = {
    "users": _schema(("user_id", L), ("tenant_id", L), ("first_name", S), ("last_name", S),
                     ("email", S), ("phone", S), ("role", S), ("privilege_id", L),
                     ("is_active", B), ("created_at", T)),
    "contacts": _schema(("contact_id", L), ("tenant_id", L), ("created_by", L), ("name", S),
                        ("first_name", S), ("last_name", S), ("phone", S), ("email", S),
                        ("is_active", B), ("created_at", T)),
    "contact_uploads": _schema(("upload_id", L), ("tenant_id", L), ("uploaded_by", L),
                               ("file_name", S), ("line_no", L), ("line", S), ("uploaded_at", T)),
    "campaigns": _schema(("campaign_id", L), ("tenant_id", L), ("user_id", L),
                         ("campaign_name", S), ("placeholder_name", S), ("option_ids_2", S),
                         ("option_ids_3", S), ("option_ids_4", S), ("is_sent", B),
                         ("is_active", B), ("created_at", T)),
    "questions": _schema(("question_id", I), ("tenant_id", L), ("text", S), ("description", S),
                         ("kind", S), ("choices", S), ("user_id", L), ("created_at", T)),
    "answer_options": _schema(("option_id", L), ("tenant_id", L), ("campaign_id", L),
                              ("question_id", I), ("label", S), ("description", S),
                              ("created_by", L), ("is_active", B), ("created_at", T)),
    "sends": _schema(("send_id", L), ("tenant_id", L), ("campaign_id", L), ("user_id", L),
                     ("subject", S), ("recipient_ids", S), ("message", S), ("created_at", T)),
    "responses": _schema(("response_id", L), ("tenant_id", L), ("campaign_id", L), ("user_id", L),
                         ("contact_id", L), ("question_id", I), ("score", S),
                         ("followup_question_id", I), ("reason_ids", S), ("mail_status", S),
                         ("ip", S), ("client_ip", S), ("forwarded_for", S), ("remote_addr", S),
                         ("location", S), ("created_at", T)),
    "tags": _schema(("tag_id", L), ("tenant_id", L), ("tag_name", S), ("created_by", L),
                    ("updated_at", T)),
    "segments": _schema(("segment_id", L), ("tenant_id", L), ("segment_name", S),
                        ("updated_at", T)),
    "contact_tag_map": _schema(("tag_map_id", L), ("tenant_id", L), ("tag_id", L),
                               ("contact_id", L)),
    "segment_tag_map": _schema(("segment_tag_map_id", L), ("tenant_id", L), ("tag_id", L),
                               ("segment_id", L)),
}

SURVEY_TABLES = tuple(RAW_SCHEMAS)

# Tables beside the application's own: its tenants, what staff asked to change, orders and address ranges.
RAW_SCHEMAS |= {
    "record_edits": _schema(("edit_id", L), ("tenant_id", L), ("action", S), ("contact_id", L), ("campaign_id", L),
                            ("question_id", L), ("option_id", L), ("user_id", L), ("tag_id", L), ("segment_id", L),
                            ("column_name", S), ("new_value", S), ("edited_by", L), ("edited_at", T)),
    "tenants": _schema(("tenant_id", L), ("tenant_name", S), ("survey_email", S)),
    "ip_ranges": _schema(("ip_from", L), ("ip_to", L), ("country", S)),
    "subscription_orders": _schema(("order_id", L), ("tenant_id", L), ("user_id", L), ("plan_id", L), ("duration_days", L),
                                   ("document", S), ("received_at", T)),
}
