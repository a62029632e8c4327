"""Extract scripts and titles from HTML pages on the JVM in a single left-to-right pass.

Comments and script bodies are consumed whole, so tags inside them are ignored. Every quantifier
is possessive or runs to the end of the page, which keeps matching time linear and stack usage
constant on pages of any size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:{_VALUE})?+"
_TAG_REST = rf"(?:[\s/]++|{_ATTRIBUTE})*+(?:>|\z)"
_COMMENT = r"<!--.*?(?:-->|\z)"

_SCRIPT_OPEN = rf"<(?i:script){_NAME_END}"
_SCRIPT_CLOSE = rf"</(?i:script){_NAME_END}[^<>]*+>"
_ANY_SCRIPT = rf"{_SCRIPT_OPEN}{_TAG_REST}.*?(?:{_SCRIPT_CLOSE}|\z)"
_UP_TO_TYPE = rf"(?:[\s/]++|(?!(?i:type)[\s/>=]){_ATTRIBUTE})*+(?i:type)\s*+=\s*+"
_JAVASCRIPT = r"""(?:"text/javascript"|'text/javascript'|text/javascript[\s>])"""
_JAVASCRIPT_BODY = (
    rf"(?s)(?=<[!sS])(?:{_COMMENT}"
    rf"|{_SCRIPT_OPEN}(?={_UP_TO_TYPE}{_JAVASCRIPT}){_TAG_REST}(.*?){_SCRIPT_CLOSE}"
    rf"|{_ANY_SCRIPT})"
)

_TITLE_OPEN = rf"<(?i:title){_NAME_END}"
_UP_TO_TITLE = rf"(?:[^<]++|{_COMMENT}|{_ANY_SCRIPT}|(?!{_TITLE_OPEN})<)*+"
# The capture group includes the closing tag's `<` to distinguish an empty title from no match.
_FIRST_TITLE = (
    rf"(?s)\A{_UP_TO_TITLE}{_TITLE_OPEN}{_TAG_REST}(.*?<)/(?i:title){_NAME_END}[^<>]*+>"
)


def javascript_bodies(html: Column | str) -> Column:
    """The non-empty bodies of the page's closed `text/javascript` scripts, in page order."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_JAVASCRIPT_BODY), 1), "")


def title_source(html: Column | str) -> Column:
    """Extract the undecoded text of the first title element, or null if there is none."""
    title_match = F.nullif(F.regexp_extract(html, _FIRST_TITLE, 1), F.lit(""))
    return F.regexp_replace(title_match, r"<\z", "")
