"""Text templates for detecting common licence notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and the ``label`` assigned to documents that match it.

    A match must contain all ``key_phrases``, which are excerpts of ``text``, and is reported at the position of the
    first one. If there are no key phrases, the whole text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a licence family wherever their words appear consecutively.
FAMILY_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = (
    ("sa", "ShareAlike"),
    ("nd", "NoDerivatives"),
    ("nc", "NonCommercial"),
    ("nc-sa", "NonCommercial-ShareAlike"),
    ("nc-nd", "NonCommercial-NoDerivatives"),
)
_SPDX_IDENTIFIERS = (
    "mit",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mpl-2.0",
    "gpl-2.0",
    "gpl-3.0",
)

# Standard licence headers and common one-line declarations.
NOTICES = (
    LicenseTemplate("mit", "Released under the MIT License.", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    *(
        LicenseTemplate(f"cc-by-{short}", f"CC BY-{short}")
        for short, _ in _CREATIVE_COMMONS_TERMS
    ),
    *(
        LicenseTemplate(f"cc-by-{short}", f"Commons Attribution-{full}")
        for short, full in _CREATIVE_COMMONS_TERMS
    ),
    *(
        LicenseTemplate(
            label, template.format(name, version), (name, f"version {version}")
        )
        for label, name, version in _GNU_LICENSES
        for template in (_GNU_HEADER, "licensed under the {}, version {}")
    ),
    *(
        LicenseTemplate(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _SPDX_IDENTIFIERS
    ),
)

TEMPLATES = FAMILY_PHRASES + NOTICES
