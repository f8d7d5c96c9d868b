"""The sequential step of the user command replay. Runs on executors, over groups that share no user or email."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa


def refused_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``seq`` of each claim whose email already belongs to another user.

    Input rows are (group, seq, user, email) and must be sorted by those columns. A null email deletes the user,
    and a negative ``seq`` marks an email's initial owner.
    """
    current_group = None
    email_by_user = {}
    owner_counts = Counter()
    for batch in batches:
        rejected_seqs = []
        for group, seq, user, email in zip(*batch.to_pydict().values(), strict=True):
            if group != current_group:
                current_group = group
                email_by_user = {}
                owner_counts = Counter()
            current_email = email_by_user.get(user)
            if (
                seq >= 0
                and email is not None
                and owner_counts[email] > (current_email == email)
            ):
                rejected_seqs.append(seq)
            else:
                owner_counts[current_email] -= 1
                owner_counts[email] += 1
                email_by_user[user] = email
        yield pa.record_batch({"seq": pa.array(rejected_seqs, pa.int64())})
