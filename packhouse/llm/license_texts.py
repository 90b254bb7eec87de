"""Public license texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{further_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Full texts of short licenses and standard headers of long ones.
TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Affero General Public License"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(further_clause=""),
    "BSD-3-Clause": _BSD.format(further_clause=_BSD_NO_ENDORSEMENT),
    "GPL-3.0-or-later": _GNU_HEADER.format(name="GNU General Public License"),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT_GRANT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Zlib": _ZLIB,
}

# Digests of the long licenses, computed by ``licenses.license_digests`` from the texts in Debian's common-licenses.
# A second digest omits the "how to apply" appendix. GNU texts map to "-only": the text alone grants no later version.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": (
        "cb3fccef5e9104de44a4776a1ba44a6c",
        "e801bfaaebbeff6ff08c7523eb45f938",
    ),
    "Artistic-1.0-Perl": ("072bf4c90ccc93c1f11a7e3286c57d8c",),
    "CC0-1.0": ("6732d34039e50913eef13669b48f1056",),
    "GFDL-1.2-only": ("addb910c36e51ff5cf47135e4af33f21",),
    "GFDL-1.3-only": ("01ec3873ddc8f40c2b3117d3ffe2de0c",),
    "GPL-1.0-only": (
        "7bcde6b4c99e14054e8d660732134ac3",
        "54520098962033896ae516b4d511dbd8",
    ),
    "GPL-2.0-only": (
        "ce867f196563ad7c8342bdb451929c25",
        "144d29944d707ad79bc9efea892320d9",
    ),
    "GPL-3.0-only": (
        "bac22b410cfd942127e30ec304a8aef5",
        "46ef9575858d34d876c539071de62db2",
    ),
    "LGPL-2.0-only": (
        "23ea9e4eaaf4fc7e9f4e487ec5e40db4",
        "d8cff56dd89207baf11140eb411994d3",
    ),
    "LGPL-2.1-only": (
        "e5e2e5cd67ccf54320313a1f38925193",
        "f1a17f49391f81a345d7b732a3fd4288",
    ),
    "LGPL-3.0-only": ("b71725bbf49d51a998bd1759e9bc8c23",),
    "MPL-1.1": ("2e2d83d9361f8e3afecfe6dbf0c4ea6e",),
    "MPL-2.0": ("9acd3336f8eda2e6fe9edb9608192525",),
}

# License names as they appear in titles and notices.
NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Zlib": ("zlib License",),
}

# One-line notices have the form "<subject> <verb> under <article> <name>."
_SUBJECTS = ("", "This work is", "This project is", "This software is", "Content is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for each license text and notice variant."""
    yield from TEXTS.items()
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for identifier in sorted(TEXTS.keys() | NAMES.keys()):
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for article, name in product(_ARTICLES, NAMES.get(identifier, ())):
            if identifier in TEXTS:
                yield identifier, f"{article} {name}\n\n{TEXTS[identifier]}"
            for subject, verb in product(_SUBJECTS, _VERBS):
                yield identifier, f"{subject} {verb} under {article} {name}."
