"""Reference text used to train the license classifier and to verify its predictions."""

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 license",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
    ),
    "AGPL": ("the GNU Affero General Public License", "the AGPL"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "MPL": ("the Mozilla Public License", "the MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": (
        "CC0",
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
    ),
    "proprietary": ("a proprietary license",),
}
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "GFDL": ("GFDL-1.3",),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Phrases that introduce the license name in a notice.
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Under the terms of",
)

# Distinctive sentences from the license texts and their standard notices.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "GPL": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
    ),
    "LGPL": (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
    ),
    "AGPL": (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Text that often surrounds a notice but does not indicate its license family.
NOTICE_PREFIXES = (
    "This work is",
    "This software is",
    "This project is",
    "Text is",
    "Copyright (c) 2020 the authors.",
)
NOTICE_SUFFIXES = (
    "version 2",
    "version 3 or later",
    "4.0 International",
    "unless otherwise noted",
    "See the LICENSE file",
)

# Synthetic sentences that use license vocabulary without granting a license from any of these families.
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license.",
    "The Apache helicopter was released from service under the new version of the plan.",
    "The general public was invited to the creative writing class on the commons.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "The pub is licensed to sell wine under the terms of its lease.",
    "The prisoner was released under the supervision of the court.",
    "A gnu is a large antelope that is distributed over the plains.",
    "Version 2.0 of the software is available under the downloads tab.",
    "You need permission to copy this key, which is free of charge.",
    "The domain of a function is part of its public documentation.",
    "Licensed under the regulations of the state medical board.",
    "This software is licensed under the terms of the enclosed agreement.",
)
# Fictitious licenses with realistic names, so the classifier learns to require a family's actual name.
FAKE_LICENSE_NAMES = (
    "the Harbour License",
    "the Harbour License, Version 2.0",
    "the Lantern 2.0 license",
    "the Lantern Public License",
    "a Meadow 4.0 International License",
)


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every notice that confirms a license family."""
    grant_notices = [
        (family, f"{grant} {name}")
        for family in LICENSE_NAMES
        for name in LICENSE_NAMES[family]
        for grant in GRANT_PHRASES
    ]
    spdx_notices = [
        (family, f"SPDX-License-Identifier: {spdx_id}")
        for family in SPDX_IDS
        for spdx_id in SPDX_IDS[family]
    ]
    return (
        grant_notices
        + spdx_notices
        + [
            (family, passage)
            for family in LICENSE_PASSAGES
            for passage in LICENSE_PASSAGES[family]
        ]
    )


def build_negative_examples() -> list[str]:
    """Return the training examples that belong to no license family."""
    fake_notices = [
        f"{grant} {name}" for name in FAKE_LICENSE_NAMES for grant in GRANT_PHRASES
    ]
    return [*HARD_NEGATIVES, *fake_notices, "SPDX-License-Identifier: Harbour-2.0"]
