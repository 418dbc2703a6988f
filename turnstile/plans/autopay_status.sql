-- Per person: stored card, consent, and whether automatic renewal can run.
SELECT CAST(id AS BIGINT) AS user_id, payphone_token IS NOT NULL AS has_card,
       coalesce(payphone_consent_signed, false) AS consent,
       payphone_token_date AS token_date, payphone_consent_date AS consent_date,
       payphone_token IS NOT NULL AND coalesce(payphone_consent_signed, false) AS auto_renew_active
FROM users
