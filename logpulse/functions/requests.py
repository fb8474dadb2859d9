"""Request-line parsing: the URL of a GET line and whether it is a content page.

The rules are deliberately simple and must be kept exactly:

* a request line counts only when the *whole* line is ``GET <url> HTTP/d?d``
  (the version's middle character is any character, so ``HTTP/1x0`` passes,
  while a trailing newline, space or word fails);
* the "extension" is not the real file extension: it is the part of the
  URL's last five characters from their first dot on, ``''`` without one;
* a content page has a non-empty URL and an extension of ``.html``,
  ``.htm`` or ``''`` (case-sensitive).

Everything is a built-in Spark expression, so the predicate stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-line match of a GET request; group 1 is the (longest) URL.  (?s) lets
# '.' match any character, \A and \z anchor at the very start and end.
REQUEST_PATTERN = r"(?s)\AGET (.+) HTTP/\d.\d\z"

# Extensions that make a URL a content page; '' is "no dot in the last five".
CONTENT_EXTENSIONS = (".html", ".htm", "")

# Number of trailing characters (code points) examined for the extension.
EXTENSION_WINDOW = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_url(request: Column | str) -> Column:
    """URL of a full-match GET request line, ``''`` otherwise, null for null."""
    return F.regexp_extract(_col(request), REQUEST_PATTERN, 1)


def url_extension(url: Column | str) -> Column:
    """From the first '.' of the URL's last five characters on; ``''`` without a dot."""
    tail = F.right(_col(url), F.lit(EXTENSION_WINDOW))
    return F.regexp_extract(tail, r"(?s)\..*", 0)


def is_content_url(url: Column | str, extensions=CONTENT_EXTENSIONS) -> Column:
    """True for a non-empty URL whose extension is one of ``extensions``; never null."""
    url = _col(url)
    return F.coalesce((url != F.lit("")) & url_extension(url).isin(*extensions), F.lit(False))


def _extension_alternative(ext: str) -> str | None:
    """Regex for URLs whose extension (first '.' of the last five characters on) is ``ext``."""
    if ext == "":
        # No dot among the last five characters (or the whole, shorter, URL).
        return rf"(?:.*[^.]{{{EXTENSION_WINDOW}}}|[^.]{{1,{EXTENSION_WINDOW - 1}}})"
    if not ext.startswith(".") or len(ext) > EXTENSION_WINDOW:
        return None
    free = EXTENSION_WINDOW - len(ext)
    lead = ".*" if free == 0 else rf"(?:.*[^.]{{{free}}}|[^.]{{0,{free - 1}}})"
    return lead + re_escape(ext)


def re_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def content_request_pattern(extensions=CONTENT_EXTENSIONS) -> str:
    """One regex that is true exactly for GET lines of content pages.

    The version suffix `` HTTP/d?d`` is anchored at the end, so the URL of
    a matching line is always the text between ``GET `` and the last nine
    characters; the extension rule becomes a condition on how that text
    ends.  Equivalent to ``is_content_url(request_url(request))`` with one
    regex evaluation instead of several.
    """
    alternatives = [a for a in (_extension_alternative(e) for e in extensions) if a]
    if not alternatives:
        return r"(?!)"
    return r"(?s)\AGET (?:" + "|".join(alternatives) + r") HTTP/\d.\d\z"


def is_content_request(request: Column | str, extensions=CONTENT_EXTENSIONS) -> Column:
    """True when a request line is a GET for a content page; never null."""
    return F.coalesce(_col(request).rlike(content_request_pattern(extensions)), F.lit(False))


def matched_request_url(request: Column | str) -> Column:
    """The URL of a line known to match the GET pattern: all but 'GET ' and ' HTTP/d.d'."""
    request = _col(request)
    return request.substr(F.lit(5), F.char_length(request) - F.lit(13))
