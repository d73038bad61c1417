"""Trading-card price and marketplace-listing analytics on PySpark."""

from cardlake.session import build_session, local_session
from cardlake.sources.lake import Lake

__all__ = ["Lake", "build_session", "local_session"]
__version__ = "0.1.0"
