"""Check user command replay against a sequential reference implementation. Users and hashes are synthetic."""

import json
import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.building import at, append_input_file, create_df, collect_sorted_rows
from tests.odd_rows import user_body
from txnflow.jobs.users import APPLIED_COMMANDS, REFUSED_COMMANDS, replay_user_commands
from txnflow.operators import components, disputes, ordering
from txnflow.operators.users import CREATE, DELETE, UPDATE_ROUTE
from txnflow.plans.users import user_command_replay
from txnflow.sources.catalog import API_REQUESTS, MESSAGES, USERS

PROFILE_FIELD_TO_COLUMN = {
    "email": "email",
    "firstName": "first_name",
    "lastName": "last_name",
    "role": "role",
}
STEPS_SCHEMA = "seq long, user string, email string"
COMPARED_COLUMNS = ("email", "hashed_password", "first_name", "last_name", "role")


def apply_user_command(users: dict, sender_ids: set, request: dict) -> str:
    route, target_id = request["route"], request["target_id"]
    if route == CREATE:
        target_id = request["request_id"]
    elif target_id not in users:
        return "not_found"
    if route == DELETE:
        return (
            "blocked" if target_id in sender_ids else users.pop(target_id) and "applied"
        )
    try:
        body = {**json.loads(request["body"])}
    except (TypeError, ValueError):
        return "invalid"
    if any(
        body.get(field) is None
        for field in [*PROFILE_FIELD_TO_COLUMN, *["passwordHash"] * (route == CREATE)]
    ):
        return "invalid"
    if any(
        user["email"] == body["email"]
        for other_id, user in users.items()
        if other_id != target_id
    ):
        return "email_taken"
    user = users.setdefault(target_id, {"hashed_password": ""})
    user.update(
        {column: body[field] for field, column in PROFILE_FIELD_TO_COLUMN.items()}
    )
    user["hashed_password"] = body.get("passwordHash") or user["hashed_password"]
    return "applied"


def reference_replay(data_dir) -> tuple[list, list]:
    def read_rows(table):
        return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()

    users = {user["id"]: user for user in read_rows(USERS)}
    sender_ids = {message["sender"] for message in read_rows(MESSAGES)}
    requests = [
        request
        for request in read_rows(API_REQUESTS)
        if request["route"] in (CREATE, UPDATE_ROUTE, DELETE)
    ]
    requests.sort(key=lambda request: (request["received_at"], request["request_id"]))
    outcomes = sorted(
        [
            (request["request_id"], apply_user_command(users, sender_ids, request))
            for request in requests
        ]
    )
    return outcomes, sorted(
        tuple(user[column] for column in COMPARED_COLUMNS) for user in users.values()
    )


def test_replay_matches_reference_on_sample_data(spark, odd_data):
    assert (
        collect_sorted_rows(
            user_command_replay(spark, str(odd_data)), "request_id", "outcome"
        )
        == reference_replay(odd_data)[0]
    )


@pytest.mark.parametrize(
    ("people", "emails", "requests"), [(12, 18, 90), (400, 150, 700)]
)
def test_replay_matches_reference_with_frequent_email_reassignment(
    source, output, monkeypatch, people, emails, requests
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    rng = random.Random(5)
    user_ids = [f"u{n}" for n in range(people)]
    commands = [
        (
            request_id,
            at(rng.randrange(40)),
            rng.choices([CREATE, UPDATE_ROUTE, DELETE], [1, 12, 1])[0],
            rng.choice([*user_ids, "u0", "u0", "unknown", None]),
            user_body(
                f"u{rng.randrange(emails)}@test",
                passwordHash=rng.choice([None, "", f"hash{request_id}"]),
            ),
        )
        for request_id in range(requests)
    ]
    append_input_file(
        source,
        USERS,
        [
            {"id": user_id, "email": f"{user_id}@test", "hashed_password": "old"}
            for user_id in user_ids
        ],
    )
    append_input_file(source, MESSAGES, [(1, "hello", "u0", at(), 1)])
    append_input_file(source, API_REQUESTS, commands)

    replay_user_commands(source, output)

    expected_outcomes, expected_users = reference_replay(source.root)
    outcomes_df = output.read(APPLIED_COMMANDS).union(output.read(REFUSED_COMMANDS))
    assert (
        collect_sorted_rows(outcomes_df, "request_id", "outcome") == expected_outcomes
    )
    assert collect_sorted_rows(output.read(USERS), *COMPARED_COLUMNS) == expected_users


def test_duplicate_email_is_rejected_until_one_user_releases_it(spark, source):
    append_input_file(
        source,
        USERS,
        [
            {"id": user_id, "email": "shared@test", "hashed_password": "old"}
            for user_id in "ab"
        ],
    )
    append_input_file(source, MESSAGES, [])
    claims = [
        ("a", "shared@test"),
        ("b", "shared@test"),
        ("b", "own@test"),
        ("a", "shared@test"),
    ]
    append_input_file(
        source,
        API_REQUESTS,
        [
            (n, at(), UPDATE_ROUTE, user_id, user_body(email))
            for n, (user_id, email) in enumerate(claims)
        ],
    )
    outcomes = collect_sorted_rows(
        user_command_replay(spark, source.root), "request_id", "outcome"
    )
    assert outcomes == [
        (0, "email_taken"),
        (1, "email_taken"),
        (2, "applied"),
        (3, "applied"),
    ]


def test_long_dependency_chain_with_hot_email_converges_in_few_iterations(
    spark, source
):
    append_input_file(
        source,
        USERS,
        [
            {"id": f"u{n}", "email": f"e{n}", "hashed_password": "old"}
            for n in range(1, 4001)
        ],
    )
    append_input_file(source, MESSAGES, [])
    claims = [(2 * n, f"u{n}", f"e{n - 1}") for n in range(1, 1001)]
    claims += [(n - 1000, f"u{n}", "e1000") for n in range(1001, 4001)]
    requests = [
        (n, at(second), UPDATE_ROUTE, user_id, user_body(email))
        for n, (second, user_id, email) in enumerate(claims)
    ]
    append_input_file(source, API_REQUESTS, requests)
    original_replay = disputes._replayed
    hot_key_step_counts = []

    def counting_replay(steps_df):
        hot_key_step_counts.append(steps_df.filter("email = 'e1000'").count())
        return original_replay(steps_df)

    with (
        patch.object(
            components, "materialized", wraps=components.materialized
        ) as materialize_spy,
        patch.object(disputes, "_replayed", counting_replay),
    ):
        outcomes = collect_sorted_rows(
            user_command_replay(spark, source.root), "request_id", "outcome"
        )
    assert outcomes == reference_replay(source.root)[0]
    assert materialize_spy.call_count < 20
    assert hot_key_step_counts == [2]


def reference_rejections(steps: list[tuple]) -> list[tuple]:
    email_by_user, rejections = {}, []
    for seq, user_id, email in steps:
        if (
            seq >= 0
            and email
            and any(
                other_email == email
                for other_id, other_email in email_by_user.items()
                if other_id != user_id
            )
        ):
            rejections.append((seq,))
        else:
            email_by_user[user_id] = email
    return rejections


def test_frequently_claimed_and_released_email_is_replayed_in_small_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(disputes, "TASK_STEPS", 60)
    rng, steps = random.Random(2), [(-1, f"u{n}", f"own{n}") for n in range(40)]
    for iteration in range(500):
        owner, contender = (f"u{user_index}" for user_index in rng.sample(range(40), 2))
        updates = [(owner, "hot"), (owner, f"own{owner[1:]}")]
        if iteration % 3 == 1:
            updates = [
                (owner, "hot"),
                (contender, "hot"),
                (owner, f"fresh{iteration}"),
                (contender, "hot"),
                (contender, f"other{iteration}"),
            ]
        elif iteration % 3 == 2:
            updates = [
                (f"guest{iteration}", "hot"),
                (f"created{iteration}", "hot"),
                (f"guest{iteration}", None),
            ]
        steps += [(len(steps) + n, *update) for n, update in enumerate(updates)]
    with patch.object(disputes, "_replayed", wraps=disputes._replayed) as replay_spy:
        rejections = collect_sorted_rows(
            disputes.find_rejected_claims(create_df(spark, STEPS_SCHEMA, steps))
        )
    assert rejections == reference_rejections(steps)
    assert all(
        call.args[0].filter("group_steps > 60").isEmpty()
        for call in replay_spy.call_args_list
    )


def test_splitting_groups_preserves_outcomes_of_random_conflicts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    monkeypatch.setattr(disputes, "TASK_STEPS", 1)
    monkeypatch.setattr(disputes, "MAX_CUTS", 2)
    rng, steps, expected = random.Random(9), [], []
    for scenario in range(400):
        user_ids, emails = (
            [f"{scenario}{kind}{n}" for n in range(rng.randint(2, 9))] for kind in "ue"
        )
        scenario_steps = [
            (-1, user_id, rng.choice(emails))
            for user_id in user_ids
            if rng.random() < 0.4
        ]
        while user_ids and len(scenario_steps) < 25:
            user_id, email = rng.choice(user_ids), rng.choice([*emails, None])
            scenario_steps.append(
                (
                    len(steps) + sum(seq >= 0 for seq, *_ in scenario_steps),
                    user_id,
                    email,
                )
            )
            user_ids = [
                other_id for other_id in user_ids if email or other_id != user_id
            ]
        steps = steps + scenario_steps
        expected = expected + reference_rejections(scenario_steps)
    assert (
        collect_sorted_rows(
            disputes.find_rejected_claims(create_df(spark, STEPS_SCHEMA, steps))
        )
        == expected
    )
