"""Discover, parse, merge and report on social media posts with Spark."""

from postlens.session import configure, get_session
from postlens.site import Site

__all__ = ["Site", "configure", "get_session"]
