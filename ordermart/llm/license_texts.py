"""Built-in license texts and notices, used when no custom catalogue is provided."""

from itertools import product

# Standard texts of short public licenses, and standard headers of long ones.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies."""

ISC_DISCLAIMER = """

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
"""

BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "0BSD": ISC_GRANT + "." + ISC_DISCLAIMER,
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER,
    "GPL-2.0": GPL_HEADER.format(2),
    "GPL-3.0": GPL_HEADER.format(3),
    "ISC": ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER,
    "MIT": MIT,
    "MPL-2.0": MPL_HEADER,
}

# Long public licenses, keyed by the `digest` that `scan_licenses` computes for the published text.
# Apache-2.0 has variants with and without its closing line and appendix.
LONG_TEXT_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de": "CC0-1.0",
    "14e38fe255b8c3b46e4ef8f98d5e1b93ab1b52177615c0853879e38309be705c": "GFDL-1.2",
    "c956c133b63da8eb5d66d4eadf1d9bc9c7adbdb4faaa4d86fa7deb7864c519c4": "GFDL-1.3",
    "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926": "GPL-1.0",
    "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae": "GPL-2.0",
    "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e": "GPL-3.0",
    "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4": "LGPL-2.0",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141": "MPL-1.1",
    "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d": "MPL-2.0",
}

# Aliases used for each license in prose, in addition to its identifier.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause", "Zero-Clause BSD"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}

# Creative Commons licenses and their versions.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Phrases that precede the license name in a one-line notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "a", "the terms of the")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def list_license_texts() -> list[tuple[str, str]]:
    """Return a (license identifier, text) pair for every built-in text and notice variant."""
    aliases_by_id = dict(LICENSE_NAMES)
    for (code, terms), (version, port) in product(
        CREATIVE_COMMONS_TERMS.items(), CREATIVE_COMMONS_VERSIONS.items()
    ):
        full_name = f"Creative Commons {terms} {version}"
        aliases_by_id[f"CC-{code}-{version}"] = (full_name, f"{full_name} {port}")
    entries = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for license_id, aliases in aliases_by_id.items():
        titles = [
            name + suffix
            for name in (license_id, *aliases)
            for suffix in ("", " License")
        ]
        variants = [
            " ".join(words)
            for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, titles)
        ]
        variants.append(f"SPDX-License-Identifier: {license_id}")
        if license_id in FULL_TEXTS:
            headings = ["", *titles, *(f"The {title}" for title in titles)]
            variants += [f"{heading}\n{FULL_TEXTS[license_id]}" for heading in headings]
        entries += [(license_id, variant) for variant in variants]
    return entries
