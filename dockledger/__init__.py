"""Purchase-order, delivery and stock analytics on Apache Spark."""

from dockledger.model.dimensions import Calendar
from dockledger.model.star import Model
from dockledger.session import build_session
from dockledger.sources.lake import Lake

__all__ = ["Calendar", "Lake", "Model", "build_session"]
