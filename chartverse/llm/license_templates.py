"""Templates for the published text of common licenses and their notices, labelled by SPDX id.

Long texts are stored alongside this module as ``license_texts/<id>.txt``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A license template. A passage matches only if it contains every ``required`` phrase word for word.

    Related licenses share nearly all their bigrams and differ in little more than a name, version or clause.
    """

    license: str
    text: str
    required: tuple[str, ...] = ()


# Placeholder template: the license ids are parsed from the expression that follows the tag.
SPDX_TAG = Template("", "SPDX-License-Identifier")

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""

MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software"""

JSON_CONDITION = "The Software shall be used for Good, not Evil"

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{more_clauses}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

BSD_ADVERTISING_CLAUSE = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""

BSD_ENDORSEMENT_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

UNLICENSE = f"""
{UNLICENSE_OPENING}
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License.
"""

GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, {versions}.
"""

# Variants of the version clause in the GNU header.
GNU_HEADER_VERSIONS = (
    "either version {} of the License, or (at your option) any later version",
    "either version {}, or (at your option) any later version",
    "version {} of the License",
)

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Licenses that are cited by name and version, keyed by SPDX id.
VERSIONED_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "Apache-2.0": ("Apache License", "2.0"),
    "EPL-1.0": ("Eclipse Public License", "1.0"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "MPL-1.1": ("Mozilla Public License", "1.1"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
}

# Creative Commons conditions and the combinations that form valid licenses.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# One-line notices have the form "<verb> <connector> <license name>".
NOTICE_VERBS = ("licensed", "released", "distributed", "available")
NOTICE_CONNECTORS = ("under", "under the terms of")

# Matches the start of the "how to apply" appendix, which copies of a license often omit.
APPENDIX = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|^(?:ADDENDUM:|EXHIBIT A -|Exhibit A -)",
    re.MULTILINE,
)


def standard_templates() -> list[Template]:
    """Return the built-in templates: full texts, file headers, one-line notices and the SPDX tag."""
    return [
        *_short_text_templates(),
        *_long_text_templates(),
        *_header_templates(),
        *_notice_templates(),
        SPDX_TAG,
    ]


def license_text(spdx_id: str) -> str:
    return (
        files(__package__)
        .joinpath("license_texts", f"{spdx_id}.txt")
        .read_text(encoding="utf-8")
    )


def _short_text_templates() -> Iterator[Template]:
    """Yield templates for short licenses. These have no title, so required phrases distinguish similar ones."""
    with_json_condition = MIT.replace(
        MIT_CONDITION, f"{MIT_CONDITION}. {JSON_CONDITION}"
    )
    bsd3_extra = f"3. {BSD_ENDORSEMENT_CLAUSE}"
    bsd4_extra = f"3. {BSD_ADVERTISING_CLAUSE} 4. {BSD_ENDORSEMENT_CLAUSE}"
    yield Template("MIT", MIT, ("shall be included in all copies",))
    yield Template("MIT-0", MIT.replace(MIT_CONDITION, ""), ("to do so. THE SOFTWARE",))
    yield Template("JSON", with_json_condition, (JSON_CONDITION,))
    yield Template("ISC", ISC, ("appear in all copies",))
    yield Template("0BSD", ISC.replace(ISC_CONDITION, ""), ("granted. THE SOFTWARE",))
    yield Template(
        "BSD-2-Clause", BSD.format(more_clauses=""), ("distribution. THIS SOFTWARE",)
    )
    yield Template(
        "BSD-3-Clause",
        BSD.format(more_clauses=bsd3_extra),
        ("in binary form must", "endorse or promote"),
    )
    yield Template(
        "BSD-4-Clause", BSD.format(more_clauses=bsd4_extra), ("advertising materials",)
    )
    yield Template("Unlicense", UNLICENSE)


def _long_text_templates() -> Iterator[Template]:
    """Yield templates for long licenses, distinguished by title. Unbundled texts use a retitled similar license."""
    for spdx_id, (name, version) in VERSIONED_LICENSES.items():
        if spdx_id == "AGPL-3.0":
            text = re.sub(
                "(?i)GNU General", "GNU Affero General", license_text("GPL-3.0")
            )
        else:
            text = license_text(spdx_id)
        for variant in dict.fromkeys([text, APPENDIX.split(text)[0]]):
            yield Template(spdx_id, variant, (f"{name} version {version}",))
    for code in CC_LICENSES:
        text = license_text("CC-BY-SA-4.0").replace(
            _expand_cc_code("BY-SA"), _expand_cc_code(code)
        )
        yield Template(
            f"CC-{code}-4.0",
            text,
            (f"Commons {_expand_cc_code(code)} 4.0 International",),
        )
    yield Template("CC0-1.0", license_text("CC0-1.0"))
    yield Template("Artistic-1.0-Perl", license_text("Artistic-1.0-Perl"))


def _header_templates() -> Iterator[Template]:
    yield Template("Apache-2.0", APACHE_HEADER, ("Apache License, Version 2.0",))
    yield Template("MPL-2.0", MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",))
    yield Template("Unlicense", UNLICENSE_OPENING)
    for spdx_id, (name, version) in VERSIONED_LICENSES.items():
        for version_clause in GNU_HEADER_VERSIONS if "GPL" in spdx_id else ():
            header = GNU_HEADER.format(
                name=name, versions=version_clause.format(version)
            )
            yield Template(spdx_id, header, (name, f"version {version}"))


def _notice_templates() -> Iterator[Template]:
    names = [
        (spdx_id, f"the {spdx_id} License")
        for spdx_id in ("MIT", "MIT-0", "ISC", "BSD-2-Clause", "BSD-3-Clause")
    ]
    names.append(("CC0-1.0", "CC0 1.0"))
    for spdx_id, (name, version) in VERSIONED_LICENSES.items():
        names += [
            (spdx_id, f"the {name}, version {version}"),
            (spdx_id, f"the {name} {version}"),
        ]
    for code in CC_LICENSES:
        aliases = (
            f"CC {code} 4.0",
            f"a Creative Commons {_expand_cc_code(code)} 4.0 International License",
        )
        names += [(f"CC-{code}-4.0", name) for name in aliases]
    for spdx_id, name in names:
        yield from (
            Template(spdx_id, f"{verb} {connector} {name}", (name,))
            for verb in NOTICE_VERBS
            for connector in NOTICE_CONNECTORS
        )
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def _expand_cc_code(code: str) -> str:
    return "-".join(CC_CONDITIONS[condition] for condition in code.split("-"))
