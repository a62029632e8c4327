"""Reference texts for training the licence classifier and confirming its predictions."""

# Licence names as they appear in notices, by family.
NAMES = {
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "the BSD License",
        "a BSD-style license",
        "the 3-clause BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "CC-BY": [
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 3.0",
        "CC BY 4.0",
    ],
    "CC-BY-NC": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 3.0",
    ],
    "CC-BY-ND": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "MIT": [
        "the MIT License",
        "an MIT-style license",
        "MIT",
    ],
    "MPL": [
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ],
    "proprietary": [
        "a proprietary license",
    ],
    "public-domain": [
        "the Creative Commons Public Domain Dedication",
        "CC0",
        "CC0 1.0 Universal",
        "the Unlicense",
    ],
}

# Licence clauses and standard notices that identify a family without naming it.
CLAUSES = {
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under"
        ' the License is distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
        "This work is in the public domain",
    ],
}

# Notice templates, each with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}, see the LICENSE file for details.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms"
    " of {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Licences outside the families above, used as examples of the classifier's unknown class.
UNKNOWN_LICENCE_NAMES = [
    "the Academic Free License, version 3.0",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Business Source License 1.1",
    "CDDL-1.0",
    "the CeCILL license",
    "the Common Development and Distribution License",
    "the Community Data License Agreement",
    "the Eclipse Public License, v. 2.0",
    "the Educational Community License, Version 2.0",
    "the Elastic License 2.0",
    "EPL-2.0",
    "EUPL-1.2",
    "the European Union Public Licence",
    "the Free Art License 1.3",
    "the GNU Free Documentation License, version 1.3",
    "ISC",
    "the LaTeX Project Public License",
    "the Microsoft Public License",
    "the Open Data Commons Attribution License",
    "the Open Database License",
    "the Open Government Licence v3.0",
    "the Open Software License, version 3.0",
    "the PostgreSQL License",
    "the Python Software Foundation License",
    "the Server Side Public License",
    "the SIL Open Font License, Version 1.1",
    "the Universal Permissive License",
    "WTFPL",
    "the zlib license",
]

# Synthetic sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = [
    "She renewed her driving license at the county office last week.",
    "The restaurant lost its liquor license after the inspection.",
    "Only a licensed electrician may work on these circuits.",
    "Researchers at MIT have built a battery that charges in minutes.",
    "He studied at MIT and later taught there.",
    "Wir fahren morgen mit dem Zug und kommen mit den Kindern zurück.",
    "Mit freundlichen Grüßen.",
    "The Apache lived in the south-west long before the railway came.",
    "Restart the Apache web server after you change the file.",
    "The museum opens to the general public in the spring.",
    "The suspect was released under strict conditions.",
    "Food was distributed under the supervision of the council.",
    "All seats are reserved, and all rights of way remain open.",
    "The creative team met in the commons to discuss the project.",
    "Version 2.0 of the software was released in May, and version 3.0 a year later.",
    "The kernel of BSD differs from the GNU system in many details.",
    "Please cc me by Friday and send a copy of the source code.",
    "Permission to enter the site is granted free of charge to any visitor.",
    "The terms of the loan are subject to change without notice.",
    "This work is about the public life of an international library.",
]
