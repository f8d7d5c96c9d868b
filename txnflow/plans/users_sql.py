"""DuckDB SQL equivalents of the queries in ``plans.users``, except the replay, which needs a sequential model."""

from txnflow.plans.sql_parts import request_bodies, text_field


def _commands_sql(route: str) -> str:
    return f"""(
    SELECT *, {text_field("doc", "email")} AS email, {text_field("doc", "firstName")} AS first_name,
           {text_field("doc", "lastName")} AS last_name, {text_field("doc", "role")} AS role,
           {text_field("doc", "passwordHash")} AS hashed_password,
           (email || first_name || last_name || role) IS NOT NULL AS has_profile,
           row_number() OVER (ORDER BY received_at, request_id) AS place
    FROM {request_bodies(route)}
)"""


USER_CREATE_BATCH = rf"""
WITH commands AS (
    SELECT *, has_profile AND hashed_password IS NOT NULL AS complete,
           sha256(json_object('received_at', epoch_us(received_at), 'request_id', request_id, 'email', email)) AS digest
    FROM {_commands_sql("POST /users")}
)
SELECT request_id, email,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN NOT complete THEN 'missing_field'
            WHEN is_held OR place > min(place) FILTER (complete) OVER (PARTITION BY email) THEN 'email_taken'
            ELSE 'created' END AS outcome,
       if(outcome = 'created', regexp_replace(digest, '(.{{8}})(....)(...)(...)(.{{12}}).*', '\1-\2-8\3-8\4-\5'), NULL)
           AS user_id
FROM commands LEFT JOIN (SELECT DISTINCT email, true AS is_held FROM app_users) USING (email)
"""

USER_UPDATE_BATCH = f"""
WITH accepted AS (
    SELECT * FROM {_commands_sql("PUT /users")} c
    WHERE has_profile AND target_id IN (SELECT id FROM app_users)
      AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.email = c.email AND u.id <> c.target_id)
    QUALIFY target_id = first(target_id) OVER (PARTITION BY email ORDER BY place)
), latest AS (
    SELECT *, arg_max(hashed_password, place) FILTER (hashed_password <> '') OVER own AS new_hash
    FROM accepted WINDOW own AS (PARTITION BY target_id) QUALIFY place = max(place) OVER own
)
SELECT id, coalesce(l.email, u.email) AS email, coalesce(new_hash, u.hashed_password) AS hashed_password,
       coalesce(l.role, u.role) AS role, coalesce(l.first_name, u.first_name) AS first_name,
       coalesce(l.last_name, u.last_name) AS last_name, is_active, created_at
FROM app_users u LEFT JOIN latest l ON target_id = id
"""

USER_DELETE_BATCH = """
WITH targets AS (
    SELECT target_id, count(*) AS requests, (SELECT count(*) FROM chat_messages WHERE sender = target_id) AS messages
    FROM api_requests WHERE route = 'DELETE /users' AND target_id IS NOT NULL GROUP BY target_id
)
SELECT *, CASE WHEN target_id NOT IN (SELECT id FROM app_users) THEN 'not_found'
               WHEN messages > 0 THEN 'blocked' ELSE 'deleted' END AS outcome
FROM targets
"""

PUBLIC_USER_EXPORT = """
SELECT id, email, first_name, last_name, role FROM app_users
"""

USER_LOOKUP_BY_EMAIL = f"""
{PUBLIC_USER_EXPORT} WHERE email IN (SELECT email FROM auth_events WHERE kind = 'login')
"""

STORED_USER_LOOKUP = USER_LOOKUP_BY_EMAIL
