"""Templates of common licences, keyed by SPDX identifier: one-line notices, file headers and short full texts."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Common notice phrasings; the placeholder takes a licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under the terms of {}",
    "Text is available under {}",
)
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
}
GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# The published wording of the licences and of their standard headers.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def standard_templates() -> Iterator[tuple[str, str]]:
    """Yield a ``(license_id, text)`` pair for each standard template."""
    names_by_license = dict(LICENSE_NAMES)
    for license_id, (title, version) in GNU_LICENSES.items():
        names_by_license[license_id] = (
            f"the GNU {title}, version {version}",
            f"the {license_id.split('-')[0]}v{version}",
        )
        yield license_id, GNU_HEADER.format(title, version)
    for code in CC_LICENSES:
        title = "-".join(CC_TERMS[term] for term in code.split("-"))
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"a Creative Commons {title} {version} {jurisdiction} License"
            names_by_license[f"CC-{code}-{version}"] = (
                f"CC {code} {version}",
                full_name,
            )
    for license_id, names in names_by_license.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield from (
            (license_id, notice.format(name))
            for notice in NOTICE_TEMPLATES
            for name in names
        )
    yield "Apache-2.0", APACHE_HEADER
    yield "MPL-2.0", MPL_HEADER
    yield "ISC", ISC_GRANT
    yield "MIT", MIT_GRANT
    bsd_variants = {
        "BSD-2-Clause": BSD_CONDITIONS,
        "BSD-3-Clause": f"{BSD_CONDITIONS} {BSD_THIRD_CONDITION}",
    }
    for license_id, conditions in bsd_variants.items():
        yield license_id, conditions
        yield license_id, f"{conditions} {BSD_DISCLAIMER}"
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
