"""Per-bucket object-store credentials.

Each bucket gets its own access keys through the S3A per-bucket options
(``fs.s3a.bucket.<name>.access.key`` and ``.secret.key``), passed as options
of the one read that needs them.  Nothing is set globally, so two reads in
one session never see each other's keys and nothing has to be swapped
between lazy reads.  Keys never appear in ``repr``; Spark redacts option
names matching ``secret`` or ``access.key`` in plans and logs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlparse


@dataclass(frozen=True)
class BucketCredentials:
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    session_token: str | None = field(default=None, repr=False)

    def __repr__(self) -> str:
        return "BucketCredentials(<redacted>)"


def normalize_uri(uri: str) -> str:
    """Read ``s3://`` locations through the S3A connector."""
    return "s3a://" + uri[len("s3://"):] if uri.startswith("s3://") else uri


def bucket_of(uri: str) -> str | None:
    parsed = urlparse(normalize_uri(uri))
    return parsed.netloc if parsed.scheme == "s3a" else None


def credential_options(uri: str, credentials: BucketCredentials | None) -> dict[str, str]:
    """Reader or writer options that scope the keys to the URI's bucket only."""
    bucket = bucket_of(uri)
    if credentials is None or bucket is None:
        return {}
    prefix = f"fs.s3a.bucket.{bucket}."
    opts = {
        prefix + "access.key": credentials.access_key,
        prefix + "secret.key": credentials.secret_key,
    }
    if credentials.session_token:
        opts[prefix + "session.token"] = credentials.session_token
        opts[prefix + "aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
        )
    return opts


def options_for_all(
    uris: Sequence[str], credentials: BucketCredentials | Mapping[str, BucketCredentials] | None
) -> dict[str, str]:
    """Options for one read over several buckets: keys by bucket name, or the same keys for each."""
    opts: dict[str, str] = {}
    for uri in uris:
        own = credentials.get(bucket_of(uri)) if isinstance(credentials, Mapping) else credentials
        opts.update(credential_options(uri, own))
    return opts
