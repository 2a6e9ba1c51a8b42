"""RE2 patterns for standard private key formats. Public keys and certificates are not matched.

Keys in a corpus are rarely well-formed files. They may be JSON-escaped, split across string literals, quoted in an
email or truncated, so each pattern matches as much key material as is present.
"""

from __future__ import annotations

import math
from base64 import b64encode

BASE64 = r"(?:[A-Za-z0-9+/=]|\\+/)"

# A line separator, including the forms used in source code, comments, quoted email and markup.
GAP = r"""(?:[\s"'`+,#*>]|\\+[nrt\r\n]|//|<br ?/?>|&#1[03];)+"""
SHORT_LAST_LINE = rf"""{BASE64}{{1,15}}(?:=|(?m:$)|["'\r…]|\.\.\.|\\+[nr])"""

# Literal or escaped whitespace.
SPACE = r"(?:\s|\\+[nrt])"


def pem_key() -> str:
    """Return a pattern for a complete PEM key block, or the base64 lines of one missing its header or footer."""
    begin, end = (
        f"-----? ?{marker} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)? ?-----?"
        for marker in ("BEGIN", "END")
    )
    header_field = r"(?:(?:Proc-Type|DEK-Info): ?[\w,-]+|(?:Version|Comment|Subject|Charset): [^\r\n\\]*)"
    patterns = (
        rf"{begin}(?:-{{0,3}}[^-])*{end}",
        rf"{begin}(?:{GAP}{header_field})*(?:(?:{GAP})?{BASE64}{{16,}})*(?:{GAP}{SHORT_LAST_LINE})?",
        rf"{BASE64}{{40,}}{GAP}(?:{BASE64}{{16,}}{GAP})*(?:{BASE64}+{GAP}){{0,2}}{end}",
    )
    return "|".join(patterns)


def encoded_key() -> str:
    """Return a pattern for single-line or wrapped base64 that encodes a key block, as in cluster configurations."""
    base64_char = r"(?:[A-Za-z0-9+/]|\\+/)"
    line_break = r"(?:\r?\n|\\+n)[ \t]*"
    markers = "|".join(
        f"(?:{line_break})?".join(fragment)
        for fragment in _base64_fragments(b"PRIVATE KEY--")
    )
    last_line = rf"{line_break}{base64_char}{{1,15}}(?:=|(?m:$))"
    return rf"(?:{base64_char}{{40,}}{line_break})*{base64_char}*(?:{markers}){base64_char}*(?:{line_break}{base64_char}{{16,}})*(?:{last_line})?=*"


def putty_key() -> str:
    """Return a pattern for the private lines of a PuTTY key file, up to its MAC or the point of truncation."""
    complete = rf"(?:{GAP}{BASE64}+)+{GAP}Private-MAC: ?[0-9a-f]*"
    truncated = rf"(?:{GAP}{BASE64}{{16,}})+(?:{GAP}{SHORT_LAST_LINE})?"
    return rf"Private-Lines: ?\d+(?:{complete}|{truncated})"


def json_web_key() -> str:
    """Return a pattern spanning the key type and private members (RFC 7518) of one JSON object, in any order."""
    quote, non_brace_text = r"""\\*["']""", "[^{}]*"
    key_type = rf"{quote}kty{quote}{SPACE}*:{SPACE}*{quote}(?:RSA|EC|OKP|oct){quote}"
    private_member = rf"{quote}(?:d|p|q|dp|dq|qi|k){quote}{SPACE}*:{SPACE}*{quote}[\w=-]{{22,}}(?:{quote})?"
    return f"{key_type}{non_brace_text}{private_member}|{private_member}{non_brace_text}{key_type}(?:{non_brace_text}{private_member})?"


def xml_key() -> str:
    """Return a pattern for an RSA key in XML, up to its last private parameter."""
    element = rf"{SPACE}*<\w+>(?:{BASE64}|{SPACE})*<\\*/\w+>"
    value = rf"(?:{BASE64}|{SPACE})+<\\*/\w+>|{BASE64}+"
    return rf"<RSAKeyValue>(?:{element})*{SPACE}*<(?:P|Q|DP|DQ|InverseQ|D)>(?:{value})(?:{SPACE}*<\\*/RSAKeyValue>)?"


def _base64_fragments(phrase: bytes) -> list[str]:
    """Return the base64 characters determined solely by ``phrase`` at each of its three possible byte alignments."""
    return [
        b64encode(bytes(offset) + phrase).decode()[
            math.ceil(4 * offset / 3) : 4 * (offset + len(phrase)) // 3
        ]
        for offset in range(3)
    ]
