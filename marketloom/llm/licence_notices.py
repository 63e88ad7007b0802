"""Reference texts used by the licence scanner for training and template matching."""

# Standard notices and well-known sentences for each licence family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "Proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
}

# Interchangeable notice prefixes that carry no information about the licence family.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is available under",
    "Published under the terms of",
)

# Synthetic sentences that share vocabulary with notices but do not grant or reserve rights under a known licence.
HARD_NEGATIVES = (
    "The motorist was released under caution and lost the license for a year.",
    "The general public can use the library free of charge.",
    "She studied at MIT and now works on version 2.0 of the software.",
    "The Apache helicopter was built under license.",
    "All seats are reserved, and human rights apply to all.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "The House of Commons praised the creative work of the foundation.",
    "This work is licensed under terms that are agreed with each customer.",
    "The pharmacy is licensed under the state health act.",
    "See the license file in the source code for more information.",
    "The report was published in the public interest without modification.",
    "You may not use this door except in an emergency.",
)
