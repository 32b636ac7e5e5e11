"""Notice templates for the license scanner, keyed by SPDX identifier."""

from enum import Enum
from itertools import product
from typing import NamedTuple


class NoticeForm(Enum):
    """The context in which a template must appear to count as a license notice."""

    SENTENCE = "anywhere"
    CLAUSE = "at the end of a clause"
    NAME = "as a heading, or after another notice and `or` or `and`"
    TAG = "before a colon and an SPDX expression, which is then the license"


class Template(NamedTuple):
    license: str
    wording: str
    form: NoticeForm = NoticeForm.SENTENCE


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# An identifying sentence from each license, quoted from its official text.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)
_OPERATIVE_SENTENCES = {
    "MIT-0": _MIT_GRANT,
    "MIT": f"{_MIT_GRANT}, subject to the following conditions",
    "0BSD": _ISC_GRANT,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies",
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission"
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions"
    ),
    "Apache-2.0": (
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
        "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
        "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work"
    ),
    "Artistic-1.0": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package"
    ),
    "CC0-1.0": (
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
        "surrenders all of Affirmer's Copyright and Related Rights"
    ),
    "GPL-3.0": '"This License" refers to version 3 of the GNU General Public License',
    "LGPL-3.0": '"This License" refers to version 3 of the GNU Lesser General Public License',
    "AGPL-3.0": '"This License" refers to version 3 of the GNU Affero General Public License',
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    ALL_RIGHTS_RESERVED: "All rights reserved",
}

# License names used in notices, in addition to the SPDX identifiers.
_LICENSE_NAMES = {
    "MIT-0": ("the MIT No Attribution License", "the MIT-0 License"),
    "MIT": ("the MIT License",),
    "0BSD": ("the BSD Zero Clause License",),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "Unlicense": ("the Unlicense",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache-2.0"),
    "Artistic-1.0": ("the Artistic License 1.0",),
    "Artistic-2.0": ("the Artistic License 2.0",),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1", "MPL-1.1"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "MPL-2.0"),
    "EPL-2.0": ("the Eclipse Public License, Version 2.0", "EPL-2.0"),
    "CC0-1.0": ("CC0 1.0",),
}
_GNU_FAMILIES = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Licenses whose version may be qualified with "only" or "or later" in a notice.
GNU_LICENSES = frozenset(
    f"{family}-{float(version)}"
    for family, _, versions in _GNU_FAMILIES
    for version in versions
)

# Maps a license to those that make it redundant, because they contain its text or have stricter terms.
CONTAINED_IN = {
    "BSD-2-Clause": ("BSD-3-Clause",),
    ALL_RIGHTS_RESERVED: ("BSD-2-Clause", "BSD-3-Clause", "MPL-1.1"),
    **{name: (f"{name}-only",) for name in GNU_LICENSES},
    **{f"{name}-or-later": (name, f"{name}-only") for name in GNU_LICENSES},
}


def _collect_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(_LICENSE_NAMES)
    for family, title, versions in _GNU_FAMILIES:
        for version in versions:
            names[f"{family}-{float(version)}"] = (
                f"the {family} v{version}",
                f"the GNU {title}, version {version}",
                f"the GNU {title} as published by the Free Software Foundation, either version {version}",
            )
    for kind, version in product(_CREATIVE_COMMONS_KINDS, _CREATIVE_COMMONS_VERSIONS):
        title = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
        names[f"CC-{kind}-{version}"] = (
            f"CC {kind} {version}",
            f"a Creative Commons {title} {version}",
        )
    return names


def build_standard_templates() -> list[Template]:
    """Build templates for license sentences, standalone names, short notices, SPDX identifiers and the SPDX tag."""
    names = _collect_license_names()
    return [
        *(
            Template(spdx_id, sentence)
            for spdx_id, sentence in _OPERATIVE_SENTENCES.items()
        ),
        *(
            Template(spdx_id, f"Licensed under {name}")
            for spdx_id in names
            for name in names[spdx_id]
        ),
        *(
            Template(spdx_id, name, NoticeForm.NAME)
            for spdx_id in names
            for name in names[spdx_id]
        ),
        *(
            Template(spdx_id, f"Licensed under {spdx_id}", NoticeForm.CLAUSE)
            for spdx_id in _LICENSE_NAMES
        ),
        *(
            Template(spdx_id, f"License: {spdx_id}", NoticeForm.NAME)
            for spdx_id in names
        ),
        Template("", "SPDX-License-Identifier", NoticeForm.TAG),
    ]
