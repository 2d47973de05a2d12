"""Text templates for detecting common licences, keyed by SPDX identifier."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Grant clauses of the permissive licences, as officially published.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

# Standard notices and the clauses above, keyed by licence ID.
LICENSE_TEXTS = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        APACHE_HEADER,
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", BSD_GRANT),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "3-Clause BSD License",
        f"{BSD_GRANT} {BSD_THIRD_CLAUSE}",
    ),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "ISC": ("the ISC License", ISC_GRANT),
    "MIT": ("the MIT License", "under MIT License", "the MIT Licence", MIT_GRANT),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "ODbL-1.0": ("Open Database License",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
# GNU licence names and versions, and Creative Commons terms, combinations and versions.
GNU_LICENSES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
    "GFDL": ("Free Documentation License", ("1.2", "1.3")),
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def common_templates() -> list[tuple[str, str]]:
    """Return (licence ID, text) pairs for common software and content licences, SPDX tags and "All rights reserved"."""
    static_templates = [
        (license_id, text)
        for license_id, texts in LICENSE_TEXTS.items()
        for text in texts
    ]
    templates = [*static_templates, *_gnu_templates(), *_creative_commons_templates()]
    license_ids = sorted({license_id for license_id, _ in templates})
    return templates + [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in license_ids
    ]


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for abbreviation, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            license_id = f"{abbreviation}-{float(version)}"
            yield license_id, f"GNU {name}, version {version}"
            yield license_id, f"GNU {name} v{version}"
            yield license_id, f"GNU {abbreviation} v{version}"
            yield license_id, f"GNU {name} as published by the Free Software Foundation, either version {version} of"


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for kind in CC_KINDS:
        for version in CC_VERSIONS:
            license_id = f"CC-{kind}-{version}"
            terms = "-".join(CC_TERMS[term] for term in kind.split("-"))
            yield license_id, f"CC {kind} {version}"
            yield license_id, f"Creative Commons {terms} {version}"
            yield license_id, f"creativecommons.org/licenses/{kind.lower()}/{version}"
