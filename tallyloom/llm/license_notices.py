"""Notice templates for common licences, keyed by SPDX identifier.

Braces mark the phrase that distinguishes a licence from similar ones and must match verbatim. An ellipsis
is a wildcard for a few words. Identifiers starting with ``LicenseRef`` denote unversioned notices.
"""

from collections.abc import Iterator
from itertools import product

# Spellings of each Creative Commons licence element across versions.
_CC_ELEMENTS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

# GNU licences as (family, title, versions).
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2", "2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
]

_OTHER_NOTICES = {
    "0BSD": [
        "distribute this software for any purpose with or without {fee is hereby granted. The software}"
    ],
    "Apache-1.1": ["{Apache Software License, Version 1.1}"],
    "Apache-2.0": [
        "{Apache License, Version 2.0}",
        "{Apache License 2.0}",
        "{Apache 2.0 License}",
        "{apache.org/licenses/LICENSE-2.0}",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "Artistic-2.0": ["{Artistic License 2.0}"],
    "BSD-2-Clause": [
        "{BSD 2-Clause}",
        "{2-Clause BSD}",
        "Redistribution and use in source and binary forms, {with or without modification, are permitted} provided "
        "that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "{BSD 3-Clause}",
        "{3-Clause BSD}",
        "be used {to endorse or promote products} derived from this software without specific prior written permission",
    ],
    "BSD-4-Clause": [
        "{BSD 4-Clause}",
        "{All advertising materials} mentioning features or use of this software must display the following",
    ],
    "BSL-1.0": ["{Boost Software License, Version 1.0}"],
    "BUSL-1.1": ["{Business Source License 1.1}"],
    "CC0-1.0": ["{CC0 1.0}", "{creativecommons.org/publicdomain/zero/1.0}"],
    "EPL-1.0": ["{Eclipse Public License v1.0}", "{Eclipse Public License - v 1.0}"],
    "EPL-2.0": [
        "{Eclipse Public License 2.0}",
        "{Eclipse Public License v2.0}",
        "{Eclipse Public License - v 2.0}",
    ],
    "ISC": [
        "under the {ISC License}",
        "distribute this software for any purpose with or without {fee is hereby granted, provided that}",
    ],
    "LicenseRef-All-Rights-Reserved": ["{All rights reserved}"],
    "MIT": [
        "under the {MIT License}",
        "terms of the {MIT License}",
        "Permission is hereby granted, free of charge, {to any person obtaining a copy of this software} and "
        "associated documentation files",
    ],
    "MIT-0": ["{MIT No Attribution}"],
    "MPL-1.1": ["{Mozilla Public License Version 1.1}"],
    "MPL-2.0": [
        "{Mozilla Public License, v. 2.0}",
        "{Mozilla Public License Version 2.0}",
        "{Mozilla Public License 2.0}",
    ],
    "OFL-1.1": ["{Open Font License, Version 1.1}"],
    "SSPL-1.0": ["{Server Side Public License}"],
    "Unlicense": [
        "This is {free and unencumbered software} released into the public domain."
    ],
    "Zlib": [
        "{The origin of this software must not be misrepresented}; you must not claim that you wrote"
    ],
}

# Maps a licence to the stricter licences that contain its full text as a prefix.
EXTENDED_BY = {
    "BSD-2-Clause": ["BSD-3-Clause", "BSD-4-Clause"],
    "BSD-3-Clause": ["BSD-4-Clause"],
}


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for kind in _CC_KINDS:
        titles = [
            "-".join(words)
            for words in product(
                *(_CC_ELEMENTS[element] for element in kind.split("-"))
            )
        ]
        names = [f"CC {kind}", f"creativecommons.org/licenses/{kind.lower()}", *titles]
        if kind == "BY":
            names[-1] = "Creative Commons Attribution"
            yield "CC-BY-4.0", "{Attribution 4.0 International}"
        else:
            yield f"LicenseRef-CC-{kind}", f"{{CC {kind}}}"
        yield from (
            (f"CC-{kind}-{version}", f"{{{name} {version}}}")
            for version in _CC_VERSIONS
            for name in names
        )


def _gnu_notices() -> Iterator[tuple[str, str]]:
    publisher_clause = "as published by the Free Software Foundation"
    version_prefixes = [
        "v",
        "version ",
        f"{publisher_clause}, version ",
        f"{publisher_clause}, either version ",
    ]
    for (family, title, versions), title_prefix in product(
        _GNU_LICENSES, ["under the", "under the terms of the"]
    ):
        yield f"LicenseRef-{family}", f"{{{title_prefix} {title}}}"
        for version, version_prefix in product(versions, version_prefixes):
            yield f"{family}-{float(version)}", f"{{{title_prefix} {title} {version_prefix}{version}}}"


def _build_notices() -> dict[str, list[str]]:
    notices = {
        spdx_id: list(templates) for spdx_id, templates in _OTHER_NOTICES.items()
    }
    for spdx_id, template in (*_creative_commons_notices(), *_gnu_notices()):
        notices.setdefault(spdx_id, []).append(template)
    for spdx_id, templates in notices.items():
        if not spdx_id.startswith("LicenseRef"):
            templates.append(f"{{SPDX-License-Identifier: {spdx_id}}}")
            templates += [
                f"SPDX-License-Identifier: ... {{{operator} {spdx_id}}}"
                for operator in ("AND", "OR")
            ]
    return notices


NOTICES = _build_notices()
