"""Licence names and notice templates used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A group of licences with similar terms, described by their titles, SPDX identifiers and distinctive passages."""

    name: str
    terms: str
    titles: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()

    @property
    def statements(self) -> tuple[str, ...]:
        """Templates that are standalone notices: passages and SPDX identifier lines."""
        return *self.passages, *(
            f"SPDX-License-Identifier: {identifier}" for identifier in self.identifiers
        )


LICENSE_FAMILIES = (
    LicenseFamily(
        "mit",
        "permissive",
        ("MIT License", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    LicenseFamily(
        "apache",
        "permissive",
        ("Apache License", "Apache Software License", "Apache 2.0 License"),
        ("Apache-2.0",),
        (
            "www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ),
    ),
    LicenseFamily(
        "bsd",
        "permissive",
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ),
    ),
    LicenseFamily(
        "isc",
        "permissive",
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    LicenseFamily(
        "mpl",
        "weak_copyleft",
        ("Mozilla Public License",),
        ("MPL-2.0",),
        ("mozilla.org/MPL/2.0",),
    ),
    LicenseFamily(
        "epl",
        "weak_copyleft",
        ("Eclipse Public License",),
        ("EPL-1.0", "EPL-2.0"),
        ("eclipse.org/legal/epl",),
    ),
    LicenseFamily(
        "lgpl",
        "weak_copyleft",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
    ),
    LicenseFamily(
        "gpl",
        "copyleft",
        ("GNU General Public License", "GNU GPL", "GPL License"),
        ("GPL-2.0", "GPL-3.0"),
    ),
    LicenseFamily(
        "agpl",
        "copyleft",
        ("GNU Affero General Public License", "GNU AGPL"),
        ("AGPL-3.0",),
    ),
    LicenseFamily(
        "cc-by",
        "permissive",
        ("CC BY", "Creative Commons Attribution"),
        ("CC-BY-3.0", "CC-BY-4.0"),
    ),
    LicenseFamily(
        "cc-by-sa",
        "copyleft",
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
        ("CC-BY-SA-4.0",),
    ),
    LicenseFamily(
        "cc-by-nd",
        "no_derivatives",
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
        ("CC-BY-ND-4.0",),
    ),
    LicenseFamily(
        "cc-by-nc",
        "non_commercial",
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ),
        ("CC-BY-NC-4.0",),
    ),
    LicenseFamily(
        "public-domain",
        "permissive",
        ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
        ),
    ),
    LicenseFamily(
        "proprietary",
        "reserved",
        passages=(
            "All rights reserved.",
            "No part of this publication may be reproduced",
            "Proprietary and confidential.",
        ),
    ),
)

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Sentence templates that wrap a licence title, and optional version suffixes for the title.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "Text is available under a {} license; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
)
VERSION_SUFFIXES = (
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " v2.1",
    " 3.0",
    " 4.0",
    " 4.0 International",
)

# Training examples for the unknown class: fictional licences, and prose that shares vocabulary with notices.
UNKNOWN_LICENSE_TITLES = (
    "Acme License",
    "Harbor Public License",
    "Open Garden Software License",
    "General Terms",
    "same terms",
)
HARD_NEGATIVES = (
    "She studied at MIT and later lost her driving license.",
    "The Apache server was restarted under heavy load.",
    "The park is open to the general public, and all seats are reserved.",
    "All people have rights.",
    "A gnu is a large antelope of the lesser plains.",
    "The eclipse drew a creative public to the commons.",
    "BSD and GNU systems both run the Mozilla browser.",
    "Permission was granted for the use of the domain.",
    "Send the files by post, with a cc to the library.",
)
