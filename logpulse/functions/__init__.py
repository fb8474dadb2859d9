"""Column -> Column building blocks shared by batch and streaming jobs."""
from logpulse.functions.requests import (CONTENT_EXTENSIONS, REQUEST_PATTERN, is_content_url,
                                         request_url, url_extension)
from logpulse.functions.times import event_time, written_day_of_month

__all__ = [
    "CONTENT_EXTENSIONS", "REQUEST_PATTERN", "event_time", "is_content_url", "request_url",
     "url_extension", "written_day_of_month",
]
