"""Reference texts used to train the license classifier and confirm its predictions."""

# Common names of the licenses in each family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "BSD": (
        "the BSD License",
        "the 3-Clause BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "EPL": ("the Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
    ),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": ("the Unlicense", "CC0 1.0 Universal", "CC0"),
}

# License grant statements, with a placeholder for the license name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This content is available under {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Distinctive sentences from the published license texts, plus common proprietary notices.
NOTICES = {
    "Apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GPL": (
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Synthetic sentences that use license vocabulary but do not grant a license.
HARD_NEGATIVES = (
    "The clerk asked for a driving license and a copy of the form.",
    "All seats in the front rows are reserved for the general public.",
    "Human rights belong to all.",
    "The prisoner was released under supervision.",
    "She studied at MIT and now works on free software.",
    "The Apache web server is distributed in source and binary packages.",
    "The public library gave notice of its new terms and conditions.",
    "A creative director needs permission to use the commons room.",
    "The Mozilla browser and the GNU compiler both reached version 3.0.",
    "The eclipse was visible from 2.0 to 4.0 degrees north.",
    "This work is available at the following domain.",
    "BSD systems include this program in their source code.",
    *(statement.format("a separate agreement") for statement in STATEMENT_TEMPLATES),
    *(statement.format("the state license") for statement in STATEMENT_TEMPLATES),
)


def templates() -> list[tuple[str, str]]:
    """Return ``family, text`` pairs for every combination of statement and license name, plus the notices."""
    statements = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in STATEMENT_TEMPLATES
    ]
    return statements + [
        (family, notice) for family, notices in NOTICES.items() for notice in notices
    ]
