"""Declared schemas of the platform's raw tables.

Every table is read with its declared types instead of inferring them, so a
file written with a drifting type fails loudly at scan time rather than
silently changing a join key or a money column.  Ids are 64-bit integers,
times are UTC instants, ``*_date`` columns are dates, class times are seconds
since local midnight and money is ``decimal(10,2)``.
"""

from __future__ import annotations

# Column declarations per table, in file order.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "gyms": [
        ("id", "bigint"), ("slug", "string"), ("name", "string"), ("logo_url", "string"),
        ("email", "string"), ("phone", "string"), ("address", "string"),
        ("primary_color", "string"), ("secondary_color", "string"), ("theme", "string"),
        ("booking_advance_days", "int"), ("is_active", "boolean"), ("payphone_enabled", "boolean"),
        ("payphone_store_id", "string"), ("payphone_client_id", "string"),
        ("payphone_token", "string"), ("payphone_client_secret", "string"),
        ("created_at", "timestamp"), ("updated_at", "timestamp"), ("timezone", "string"),
        ("payphone_coding_password", "string"), ("saas_plan_id", "bigint"),
        ("saas_price", "decimal(10,2)"), ("saas_max_users", "int"), ("saas_status", "string"),
        ("saas_start_date", "date"), ("saas_next_payment", "date"), ("saas_billing_months", "int"),
    ],
    "users": [
        ("id", "bigint"), ("cedula", "string"), ("name", "string"), ("email", "string"),
        ("phone", "string"), ("birth_date", "date"), ("emergency_contact_name", "string"),
        ("emergency_contact_phone", "string"), ("is_active", "boolean"),
        ("is_super_admin", "boolean"), ("qr_code", "string"), ("payphone_token", "string"),
        ("payphone_token_date", "timestamp"), ("payphone_consent_signed", "boolean"),
        ("payphone_consent_date", "timestamp"), ("created_at", "timestamp"),
        ("updated_at", "timestamp"), ("lost_recurring_discount", "boolean"),
        ("consent_ip", "string"), ("consent_date", "timestamp"), ("consent_version", "string"),
        ("consent_signature_url", "string"),
    ],
    "user_gym_roles": [
        ("id", "bigint"), ("user_id", "bigint"), ("gym_id", "bigint"), ("role", "string"),
        ("is_active", "boolean"), ("created_at", "timestamp"),
    ],
    "membership_types": [
        ("id", "bigint"), ("gym_id", "bigint"), ("name", "string"), ("description", "string"),
        ("duration_value", "int"), ("duration_unit", "string"), ("price", "decimal(10,2)"),
        ("sessions_per_week", "int"), ("is_active", "boolean"), ("created_at", "timestamp"),
        ("updated_at", "timestamp"), ("is_public", "boolean"),
        ("recurring_discount", "decimal(5,2)"),
    ],
    "memberships": [
        ("id", "bigint"), ("user_id", "bigint"), ("gym_id", "bigint"),
        ("membership_type_id", "bigint"), ("start_date", "date"), ("end_date", "date"),
        ("status", "string"), ("auto_renew", "boolean"), ("created_at", "timestamp"),
        ("updated_at", "timestamp"), ("recurring_failed_attempts", "int"),
        ("last_charge_attempt", "date"),
    ],
    "payments": [
        ("id", "bigint"), ("gym_id", "bigint"), ("user_id", "bigint"),
        ("membership_id", "bigint"), ("membership_type_id", "bigint"),
        ("amount", "decimal(10,2)"), ("method", "string"), ("status", "string"),
        ("notes", "string"), ("registered_by", "bigint"), ("payphone_transaction_id", "string"),
        ("payphone_response", "string"), ("created_at", "timestamp"),
    ],
    "sessions": [
        ("id", "bigint"), ("gym_id", "bigint"), ("name", "string"), ("description", "string"),
        ("max_capacity", "int"), ("duration_minutes", "int"), ("difficulty", "string"),
        ("is_active", "boolean"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "schedules": [
        ("id", "bigint"), ("gym_id", "bigint"), ("session_id", "bigint"),
        ("instructor_id", "bigint"), ("day_of_week", "int"), ("start_time", "int"),
        ("end_time", "int"), ("is_active", "boolean"), ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ],
    "class_instances": [
        ("id", "bigint"), ("gym_id", "bigint"), ("schedule_id", "bigint"),
        ("session_id", "bigint"), ("instructor_id", "bigint"), ("class_date", "date"),
        ("start_time", "int"), ("end_time", "int"), ("max_capacity", "int"),
        ("status", "string"), ("created_at", "timestamp"),
    ],
    "bookings": [
        ("id", "bigint"), ("gym_id", "bigint"), ("user_id", "bigint"),
        ("class_instance_id", "bigint"), ("status", "string"), ("booked_by", "bigint"),
        ("booked_by_role", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "attendance": [
        ("id", "bigint"), ("gym_id", "bigint"), ("user_id", "bigint"),
        ("membership_id", "bigint"), ("booking_id", "bigint"), ("check_in_time", "timestamp"),
        ("method", "string"), ("validated_by", "bigint"), ("notes", "string"),
    ],
    "payment_intents": [
        ("id", "bigint"), ("client_transaction_id", "string"), ("user_id", "bigint"),
        ("gym_id", "bigint"), ("membership_type_id", "bigint"), ("amount", "decimal(10,2)"),
        ("status", "string"), ("payphone_transaction_id", "string"),
        ("payphone_response", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "instructors": [
        ("id", "bigint"), ("gym_id", "bigint"), ("user_id", "bigint"), ("name", "string"),
        ("specialization", "string"), ("phone", "string"), ("is_active", "boolean"),
        ("is_head_coach", "boolean"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ],
    "wods": [
        ("id", "bigint"), ("gym_id", "bigint"), ("wod_date", "date"), ("title", "string"),
        ("description", "string"), ("warmup", "string"), ("workout", "string"),
        ("cooldown", "string"), ("notes", "string"), ("difficulty", "string"),
        ("created_by", "bigint"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
        ("is_pending", "boolean"),
    ],
    "training_plan_assignments": [
        ("id", "bigint"), ("training_plan_id", "bigint"), ("plan_name", "string"),
        ("plan_is_active", "boolean"), ("instructor_id", "bigint"), ("user_id", "bigint"),
        ("gym_id", "bigint"), ("assigned_at", "timestamp"), ("expires_at", "timestamp"),
    ],
    "notifications": [
        ("id", "bigint"), ("user_id", "bigint"), ("gym_id", "bigint"), ("title", "string"),
        ("message", "string"), ("type", "string"), ("is_read", "boolean"), ("created_at", "timestamp"),
    ],
}

# Columns that may never be NULL, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "gyms": ["id", "slug", "name"],
    "users": ["id", "cedula", "name"],
    "user_gym_roles": ["id", "user_id", "role"],
    "membership_types": ["id", "gym_id", "name", "duration_value", "duration_unit", "price"],
    "memberships": ["id", "user_id", "gym_id", "membership_type_id", "start_date", "end_date"],
    "payments": ["id", "gym_id", "user_id", "amount", "method"],
    "sessions": ["id", "gym_id", "name", "max_capacity", "duration_minutes"],
    "schedules": ["id", "gym_id", "session_id", "day_of_week", "start_time", "end_time"],
    "class_instances": [
        "id", "gym_id", "schedule_id", "session_id", "class_date", "start_time", "end_time",
        "max_capacity",
    ],
    "bookings": ["id", "gym_id", "user_id", "class_instance_id"],
    "attendance": ["id", "gym_id", "user_id"],
    "payment_intents": [
        "id", "client_transaction_id", "user_id", "gym_id", "membership_type_id", "amount",
    ],
}

# Documented value sets of enum-like text columns (the stored values are Spanish or
# English as the platform writes them; cortesia, beca and anulado are in use too).
VALUE_DOMAINS: dict[tuple[str, str], list[str]] = {
    ("user_gym_roles", "role"): ["super_admin", "admin", "recepcionista", "instructor", "user"],
    ("membership_types", "duration_unit"): ["days", "weeks", "months", "years"],
    ("memberships", "status"): ["active", "expired", "cancelled", "pending"],
    ("payments", "method"): ["efectivo", "transferencia", "tarjeta", "payphone", "cortesia", "beca"],
    ("payments", "status"): ["pagado", "pendiente", "fallido", "anulado"],
    ("sessions", "difficulty"): ["beginner", "intermediate", "advanced"],
    ("class_instances", "status"): ["scheduled", "completed", "cancelled"],
    ("bookings", "status"): ["confirmed", "cancelled", "attended", "no_show"],
    ("attendance", "method"): ["qr", "manual", "cedula"],
    ("payment_intents", "status"): ["pending", "completed", "failed", "expired"],
    ("gyms", "saas_status"): ["active", "suspended"],
}

# Natural keys that must be unique besides ``id`` (NULLs are exempt).
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "gyms": [["slug"]],
    "users": [["cedula"], ["qr_code"]],
    "bookings": [["user_id", "class_instance_id"]],
    "class_instances": [["schedule_id", "class_date"]],
    "payment_intents": [["client_transaction_id"]],
}

# Reference columns: (table, column) -> parent table whose ``id`` it names.
# Coach ids and platform-plan ids have no table here and are not checked.
REFERENCES: dict[tuple[str, str], str] = {
    ("user_gym_roles", "user_id"): "users",
    ("user_gym_roles", "gym_id"): "gyms",
    ("membership_types", "gym_id"): "gyms",
    ("memberships", "user_id"): "users",
    ("memberships", "gym_id"): "gyms",
    ("memberships", "membership_type_id"): "membership_types",
    ("payments", "gym_id"): "gyms",
    ("payments", "user_id"): "users",
    ("payments", "membership_id"): "memberships",
    ("payments", "membership_type_id"): "membership_types",
    ("payments", "registered_by"): "users",
    ("sessions", "gym_id"): "gyms",
    ("schedules", "gym_id"): "gyms",
    ("schedules", "session_id"): "sessions",
    ("class_instances", "gym_id"): "gyms",
    ("class_instances", "schedule_id"): "schedules",
    ("class_instances", "session_id"): "sessions",
    ("bookings", "gym_id"): "gyms",
    ("bookings", "user_id"): "users",
    ("bookings", "class_instance_id"): "class_instances",
    ("bookings", "booked_by"): "users",
    ("attendance", "gym_id"): "gyms",
    ("attendance", "user_id"): "users",
    ("attendance", "membership_id"): "memberships",
    ("attendance", "booking_id"): "bookings",
    ("attendance", "validated_by"): "users",
    ("payment_intents", "user_id"): "users",
    ("payment_intents", "gym_id"): "gyms",
    ("payment_intents", "membership_type_id"): "membership_types",
}

# Event-time column of each fact table: clean copies are written sorted by it, so
# time-bounded scans skip row groups by their min/max statistics.
EVENT_TIME: dict[str, str] = {
    "memberships": "created_at",
    "payments": "created_at",
    "class_instances": "class_date",
    "bookings": "created_at",
    "attendance": "check_in_time",
    "payment_intents": "created_at",
}

# The tables that ingest, audit and snapshots cover; coaching content and notifications are read as they are.
RAW_TABLES: list[str] = list(REQUIRED_COLUMNS)


def ddl(name: str) -> str:
    """DDL string of a table's declared schema, usable with ``DataFrameReader.schema``."""
    return ", ".join(f"`{col}` {typ}" for col, typ in TABLE_COLUMNS[name])


def columns(name: str) -> list[str]:
    return [col for col, _ in TABLE_COLUMNS[name]]
