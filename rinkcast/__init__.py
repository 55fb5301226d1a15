"""Score hockey skaters' seasons and forecast the next one, as Spark jobs."""

from rinkcast.session import build_session
from rinkcast.settings import Settings

__all__ = ["Settings", "build_session"]
