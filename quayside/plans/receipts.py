"""Receipts: idempotency markers committed with a load's rows to record that it was applied."""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from quayside.errors import DeclarationError


@dataclass(frozen=True)
class Receipt:
    """Identifies a load by its ``sequence`` number within the series ``name``.

    A table keeps the highest sequence number of each series, even after a truncate or rebuild.
    To deliberately reload the same runs, use a new name.
    """

    name: str
    sequence: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[a-z0-9_.-]+", self.name) or self.sequence < 0:
            raise DeclarationError(
                f"a receipt is a name of a-z, 0-9 and _.- with a step from 0, got {self!r}"
            )

    @classmethod
    def for_run(cls, run: date, prefix: str = "run") -> "Receipt":
        """Create a receipt for ``run`` in its own series, since runs may complete in any order."""
        return cls(f"{prefix}-{run.isoformat().lower().replace(':', '.')}")

    @classmethod
    def covering(cls, prefix: str, parts: Iterable[str]) -> "Receipt":
        """Create a receipt from an order-independent hash of ``parts``."""
        digest = hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()
        return cls(f"{prefix}-{digest[:32]}")

    def __str__(self) -> str:
        return f"{self.name}@{self.sequence}"
