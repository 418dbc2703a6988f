"""Copies of the tables for outside analysts, without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.sources import schemas
from turnstile.sources.tables import Tables

# Personal data, credentials, gateway answers, consent details and free notes, per table.
LEFT_OUT = {
    "gyms": ["email", "phone", "address", "payphone_store_id", "payphone_client_id", "payphone_token",
             "payphone_client_secret", "payphone_coding_password"],
    "users": ["cedula", "name", "email", "phone", "birth_date", "emergency_contact_name", "emergency_contact_phone",
              "qr_code", "payphone_token", "payphone_consent_signed", "payphone_consent_date", "consent_ip",
              "consent_date", "consent_version", "consent_signature_url"],
    "payments": ["notes", "payphone_response"],
    "attendance": ["notes"],
    "payment_intents": ["payphone_response"],
}


def person_key(person_id: Column, secret: bytes) -> Column:
    """A person's pseudonym: their 64-bit id encrypted as a single AES block.

    Encryption maps different ids to different keys, gives the same key for the same secret, and
    cannot be undone without it.  The secret is part of the query plan, so keep plans and event
    logs of this job to those who may know it.
    """
    block = F.unhex(F.lpad(F.hex(person_id), 16, "0"))
    key = F.lit(hashlib.sha256(secret).digest())
    return F.lower(F.hex(F.aes_encrypt(block, key, F.lit("ECB"), F.lit("PKCS"))))


def pseudonymised_tables(t: Tables, secret: bytes) -> dict[str, DataFrame]:
    """Every raw table with keys for person ids and without its personal columns; all rows are kept.

    People have ``person_key`` and ``birth_year`` in place of id and birth date.
    """
    out = {}
    for name in schemas.RAW_TABLES:
        kept = []
        for column in schemas.columns(name):
            if name == "users" and column == "id":
                kept += [person_key(F.col("id"), secret).alias("person_key"), F.year("birth_date").alias("birth_year")]
            elif schemas.REFERENCES.get((name, column)) == "users":
                kept.append(person_key(F.col(column), secret).alias(column))
            elif column not in LEFT_OUT.get(name, []):
                kept.append(F.col(column))
        out[name] = t[name].select(*kept)
    return out
