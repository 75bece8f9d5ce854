"""Text encoders that convert product names into fixed-width vectors."""

from typing import Protocol

from pyspark.sql import DataFrame


class Encoder(Protocol):
    """The encoder interface used by the embedding jobs."""

    @property
    def width(self) -> int:
        """The embedding dimension."""

    @property
    def identity(self) -> str:
        """An identifier that differs between encoders whose vectors are not comparable."""

    def encode(self, texts: DataFrame, column: str) -> DataFrame:
        """Add an ``embedding`` column. The values in ``column`` must be distinct and non-null."""
