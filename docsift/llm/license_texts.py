"""Texts of well-known licences and of the one-line notices that name them, by SPDX identifier.

Short licences stand here, the others in the folder license_files.
"""

import re
from importlib.resources import files

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

LICENSE_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""" + _WARRANTY,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""" + _ISC_WARRANTY,
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.
""" + _ISC_WARRANTY,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_THIRD + _BSD_WARRANTY,
    **{f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
       for f in files("docsift.llm").joinpath("license_files").iterdir() if f.name.endswith(".txt")},
}

# Other forms in which the same licences are published: (pattern, what stands there instead).
_FORMS = [
    (r"(?is)\n[^\n]*how to (apply|use) th(e|is|ese) .*", "\n"),
    (r"(?s)\s*END OF TERMS AND CONDITIONS\s*$", "\n"),
    (r"(?m)^ *[1-3]\. (?=Redistributions|Neither)", ""),
    (r"THE COPYRIGHT HOLDER OR", "THE COPYRIGHT OWNER OR"),
    (r"THE COPYRIGHT HOLDERS AND CONTRIBUTORS(?s:(.*))THE COPYRIGHT (HOLDER|OWNER) OR",
     r"THE REGENTS AND CONTRIBUTORS\1THE REGENTS OR"),
    (r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA +02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
]


def published_forms(text: str) -> list[str]:
    """``text`` as it stands and in the other forms in which it is published."""
    found = {text}
    for pattern, instead in _FORMS:
        found |= {re.sub(pattern, instead, t) for t in found}
    return sorted(found)


RESERVED = "all-rights-reserved"
# Notices that stand alone on a line and name the licence of what surrounds them.
LICENSE_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use'),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("Apache-2.0", "to you under the Apache License, Version 2.0 (the"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public"),
    # The version stands on another line of these headers.
    ("GPL", "it under the terms of the GNU General Public License as published by"),
    ("GPL", "modify it under the terms of the GNU General Public License"),
    ("LGPL", "it under the terms of the GNU Lesser General Public License as published by"),
    ("LGPL", "modify it under the terms of the GNU Lesser General Public"),
    ("AGPL", "it under the terms of the GNU Affero General Public License as published by"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    (RESERVED, "All rights reserved."),
    *[(i, f"SPDX-License-Identifier: {i}") for name in LICENSE_TEXTS
      for i in ([f"{name}-only", f"{name}-or-later", name] if name.startswith(("GPL", "LGPL", "GFDL")) else [name])],
]
