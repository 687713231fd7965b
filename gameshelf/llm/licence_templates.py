"""Reference text for licence classification: standard notices, key sentences and common short forms per family."""

TEMPLATES = {
    "mit": (
        "the MIT License",
        "MIT licensed",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software",
    ),
    "bsd": (
        "the BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer",
    ),
    "isc": (
        "the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    "apache": (
        "the Apache License, Version 2.0",
        "Apache License 2.0",
        "the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "License: GPLv3",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "the Mozilla Public License",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "https://creativecommons.org/licenses/by/4.0/",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "https://creativecommons.org/licenses/by-nd/4.0/",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Phrases that introduce the name of any licence.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is available under",
    "Use of this source code is governed by",
    "Published under",
    "Copyright (c) 2020 The Authors.",
)

# Licences outside the families above, used as training examples for the unknown-licence class.
OTHER_LICENCES = (
    "Artistic",
    "Boost Software",
    "Eclipse Public",
    "European Union Public",
    "Open Database",
    "Open Font",
    "zlib",
    "Academic Free",
    "Common Development and Distribution",
    "Business Source",
    "GNU Free Documentation",
    "Open Government",
    "Python Software Foundation",
    "Server Side Public",
    "Universal Permissive",
    "Educational Community",
)

# Negative examples: ordinary sentences that share vocabulary with licence text.
HARD_NEGATIVES = (
    "You need a license to drive",
    "She is a licensed nurse",
    "He studied at MIT",
    "Wir kommen mit dem Zug",
    "The table is reserved for all guests",
    "All people have equal rights",
    "The park is open to the general public",
    "The Apache web server was restarted",
    "The band released version 2.0 of the song",
    "A gnu grazed under the tree",
    "The prisoner was released under guard",
    "Permission was granted to leave early",
    "The software is free of charge",
    "Creative people met in the commons",
    "Send a copy by mail and cc the office",
    "Her fishing license has expired",
    "The source of the river is in the public park",
    "They came to terms with the conditions",
)
