"""Motor-racing results and lap-timing analytics on Apache Spark."""

from lapledger.settings import Settings

__all__ = ["Settings"]
