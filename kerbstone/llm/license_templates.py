"""Default license templates for scanning: notices, distinctive excerpts and short full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class License:
    """A license's SPDX identifier, its category and the text templates used to detect it."""

    name: str
    kind: str
    templates: tuple[str, ...]


def _build_notices(*titles: str) -> tuple[str, ...]:
    prefixes = ["Licensed", "Released", "Distributed"]
    prefixes += [
        f"This {subject} is licensed" for subject in ("work", "project", "software")
    ]
    return tuple(f"{prefix} under {title}." for title in titles for prefix in prefixes)


def _build_spdx_license(name: str, kind: str, *templates: str) -> License:
    return License(name, kind, (*templates, f"SPDX-License-Identifier: {name}"))


def _build_permissive_license(name: str, title: str, *templates: str) -> License:
    return _build_spdx_license(
        name, "permissive", *templates, *_build_notices(f"the {title}")
    )


def _build_gnu_license(name: str, title: str, version: str, *excerpts: str) -> License:
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {title} Public License as published by the Free Software Foundation, either"
        f" version {version} of the License, or (at your option) any later version."
    )
    notices = _build_notices(f"the GNU {title} Public License, version {version}")
    return _build_spdx_license(
        name, "copyleft", header, *excerpts, *notices, *_build_versioned_tags(name)
    )


def _build_gfdl_license(version: str, *excerpts: str) -> License:
    name = f"GFDL-{version}"
    title = f"the GNU Free Documentation License, Version {version}"
    header = (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        f" {title} or any later version published by the Free Software Foundation"
    )
    return _build_spdx_license(
        name,
        "copyleft",
        header,
        *excerpts,
        *_build_notices(title),
        *_build_versioned_tags(name),
    )


def _build_versioned_tags(name: str) -> Iterator[str]:
    return (
        f"SPDX-License-Identifier: {name}-{suffix}" for suffix in ("only", "or-later")
    )


def _build_cc_licenses(terms: str, title: str, kind: str) -> Iterator[License]:
    for version, jurisdiction in (
        ("2.0", "Generic"),
        ("3.0", "Unported"),
        ("4.0", "International"),
    ):
        titles = (
            f"CC {terms} {version}",
            f"a Creative Commons {title} {version} {jurisdiction} License",
        )
        yield _build_spdx_license(
            f"CC-{terms}-{version}", kind, *_build_notices(*titles)
        )


# These excerpts are quoted from the published license texts.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

MIT_TEXT = f"""{MIT_GRANT}
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

APACHE_GRANT = """Subject to the terms and conditions of this License, each Contributor hereby
grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright
license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense,
and distribute the Work and such Derivative Works in Source or Object form."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:"""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

# The third clause without the project-specific names.
BSD_NO_ENDORSEMENT = """The names of its contributors may not be used to endorse or promote products
derived from this software without specific prior written permission."""

BSD_CONDITIONS = """Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

BSD_2_TEXT = "\n".join((BSD_GRANT, BSD_CONDITIONS, BSD_DISCLAIMER))
BSD_3_TEXT = "\n".join((BSD_GRANT, BSD_CONDITIONS, BSD_THIRD_CLAUSE, BSD_DISCLAIMER))

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

MPL_TERMS = """All distribution of Covered Software in Source Code Form, including any Modifications
that You create or to which You contribute, must be under the terms of this License."""

MPL_1_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1
(the "License"); you may not use this file except in compliance with the License."""

MPL_1_TERMS = """The Modifications which You create or to which You contribute are governed by the
terms of this License, including without limitation Section 2.2."""

ARTISTIC_INTENT = """The intent of this document is to state the conditions under which a Package
may be copied, such that the Copyright Holder maintains some semblance of artistic control over the
development of the package, while giving the users of the package the right to use and distribute
the Package in a more-or-less customary fashion, plus the right to make reasonable modifications."""

GFDL_PURPOSE = """The purpose of this License is to make a manual, textbook, or other functional and
useful document "free" in the sense of freedom: to assure everyone the effective freedom to copy and
redistribute it, with or without modifying it, either commercially or noncommercially."""

GFDL_RELICENSING = """An MMC is "eligible for relicensing" if it is licensed under this License, and
if all works that were first published under this License somewhere other than this MMC, and
subsequently incorporated in whole or in part into the MMC, (1) had no cover texts or invariant
sections, and (2) were thus incorporated prior to November 1, 2008."""

LIBRARY_GPL_SCOPE = """This license, the Library General Public License, applies to some specially
designated Free Software Foundation software, and to any other libraries whose authors decide to use
it."""

GPL_2_SCOPE = """This General Public License applies to most of the Free Software Foundation's
software and to any other program whose authors commit to using it."""

GPL_3_PREAMBLE = """By contrast, the GNU General Public License is intended to guarantee your freedom
to share and change all versions of a program--to make sure it remains free software for all its
users."""

AGPL_3_PREAMBLE = """The GNU Affero General Public License is a free, copyleft license for software
and other kinds of works, specifically designed to ensure cooperation with the community in the case
of network server software."""

LGPL_2_SCOPE = """This license, the Lesser General Public License, applies to some specially
designated software packages--typically libraries--of the Free Software Foundation and other authors
who decide to use it."""

LGPL_3_PREAMBLE = """This version of the GNU Lesser General Public License incorporates the terms and
conditions of version 3 of the GNU General Public License, supplemented by the additional
permissions listed below."""

CC0_PURPOSE = """Certain owners wish to permanently relinquish those rights to a Work for the
purpose of contributing to a commons of creative, cultural and scientific works ("Commons") that the
public can reliably and without fear of later claims of infringement build upon, modify, incorporate
in other works, reuse and redistribute as freely as possible in any form whatsoever and for any
purposes, including without limitation commercial purposes."""

UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

ALL_RIGHTS_RESERVED = License(
    "LicenseRef-All-Rights-Reserved", "restricted", ("All rights reserved.",)
)

LICENSES = (
    _build_permissive_license("MIT", "MIT License", MIT_GRANT, MIT_TEXT),
    _build_permissive_license(
        "Apache-2.0", "Apache License, Version 2.0", APACHE_HEADER, APACHE_GRANT
    ),
    _build_permissive_license(
        "BSD-2-Clause", "BSD 2-Clause License", BSD_GRANT, BSD_2_TEXT
    ),
    _build_permissive_license(
        "BSD-3-Clause",
        "BSD 3-Clause License",
        BSD_THIRD_CLAUSE,
        BSD_NO_ENDORSEMENT,
        BSD_3_TEXT,
    ),
    _build_permissive_license("ISC", "ISC License", ISC_GRANT),
    _build_spdx_license("Unlicense", "public-domain", UNLICENSE_HEADER),
    _build_spdx_license(
        "CC0-1.0", "public-domain", CC0_PURPOSE, *_build_notices("CC0 1.0 Universal")
    ),
    _build_spdx_license(
        "MPL-2.0",
        "copyleft",
        MPL_HEADER,
        MPL_TERMS,
        *_build_notices("the Mozilla Public License 2.0"),
    ),
    _build_spdx_license("MPL-1.1", "copyleft", MPL_1_HEADER, MPL_1_TERMS),
    _build_spdx_license("Artistic-1.0-Perl", "copyleft", ARTISTIC_INTENT),
    _build_gfdl_license("1.2", GFDL_PURPOSE),
    _build_gfdl_license("1.3", GFDL_RELICENSING),
    _build_gnu_license("GPL-2.0", "General", "2", GPL_2_SCOPE),
    _build_gnu_license("GPL-3.0", "General", "3", GPL_3_PREAMBLE),
    _build_gnu_license("LGPL-2.0", "Library General", "2", LIBRARY_GPL_SCOPE),
    _build_gnu_license("LGPL-2.1", "Lesser General", "2.1", LGPL_2_SCOPE),
    _build_gnu_license("LGPL-3.0", "Lesser General", "3", LGPL_3_PREAMBLE),
    _build_gnu_license("AGPL-3.0", "Affero General", "3", AGPL_3_PREAMBLE),
    *_build_cc_licenses("BY", "Attribution", "permissive"),
    *_build_cc_licenses("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_licenses("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_build_cc_licenses("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_build_cc_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_cc_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    ALL_RIGHTS_RESERVED,
)
