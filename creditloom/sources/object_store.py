"""Access to the buckets of an S3-compatible object store through ``s3a://`` locations."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Keep credentials out of the Spark config: each process reads them from its own environment
# (AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY), falling back to the instance's IAM role.
_CREDENTIAL_PROVIDERS = (
    "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider",
    "org.apache.hadoop.fs.s3a.auth.IAMInstanceCredentialsProvider",
)


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible object store at ``endpoint``. Requires the ``hadoop-aws`` package."""

    endpoint: str
    region: str = "us-east-1"

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "ObjectStore | None":
        """Build a store from AWS_ENDPOINT_URL and AWS_REGION. Return None if no endpoint is set."""
        endpoint = environment.get("AWS_ENDPOINT_URL")
        return (
            cls(endpoint, environment.get("AWS_REGION", cls.region))
            if endpoint
            else None
        )

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark config that makes a new session use this store for all buckets."""
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in self._options().items()
        }

    def attach(self, spark: SparkSession, location: str) -> None:
        """Configure a running session to use this store for one ``s3a://`` location's bucket."""
        url = urlsplit(location)
        if url.scheme == "s3a":
            hadoop_conf = spark._jsc.hadoopConfiguration()
            for name, value in self._options().items():
                hadoop_conf.setIfUnset(f"fs.s3a.bucket.{url.netloc}.{name}", value)

    def _options(self) -> dict[str, str]:
        """Return the S3A options. Path-style access is enabled as self-hosted stores expect it."""
        return {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "path.style.access": "true",
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
            "aws.credentials.provider": ",".join(_CREDENTIAL_PROVIDERS),
        }
