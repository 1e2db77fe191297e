"""Business rules and naming conventions shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Settings:
    """Run parameters. The defaults match the sample tables.

    Attributes:
        run_date: Date of the run. Daily jobs process the previous day.
        time_zone: Time zone for timestamps in extracts and file names.
        tenant: Application whose profiles and brands are extracted.
        trigger_family: LIKE pattern for the score families that mark a profile as changed.
        private_family: LIKE pattern for the score families excluded from all extracts.
        key_longer_than: A customer key is valid only if its length exceeds this value.
        linked_after: A key-to-profile link is valid only if created after this date.
        interest_threshold: Minimum score required for an interest label.
        demographic_prefix: Prefix of the demographic codes in a coded extract.
        user_column: Name of the customer key column in a coded extract.
        shard_rows: Target number of rows per shard file.
        file_prefix: File name prefix for coded extracts, header files and manifests.
        wide_stem: File name prefix for wide shard files.
        header_count: Fixed count that the recipient expects on the manifest's last line.
        key_digest: Digest that the recipient's OpenSSL uses to derive keys from the passphrase.
    """

    run_date: date = date(2024, 1, 16)
    time_zone: str = "UTC"
    tenant: str = "main"
    trigger_family: str = "demographics%"
    private_family: str = "tags_private%"
    key_longer_than: int = 15
    linked_after: str = "20171108"
    interest_threshold: float = 0.1
    demographic_prefix: str = "D"
    user_column: str = "USER_ID"
    shard_rows: int = 20_000
    file_prefix: str = "EXTRACT"
    wide_stem: str = "profile-wide"
    header_count: int = 1399
    key_digest: str = "sha256"

    def day(self, days_back: int = 1) -> date:
        """Return the date ``days_back`` days before the run date (the previous day by default)."""
        return self.run_date - timedelta(days=days_back)

    def cohort(self, days_back: int = 1) -> str:
        """Return ``day(days_back)`` as ``yyyyMMdd``, the date format used in the tables."""
        return self.day(days_back).strftime("%Y%m%d")


DEFAULT_SETTINGS = Settings()
