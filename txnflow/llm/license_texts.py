"""Default phrases and templates for license scanning."""

# (label, phrase) pairs that indicate a license wherever they appear in a text.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, notice) pairs: common one-line notices and distinctive excerpts from the license texts.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    ("gpl", "Licensed under the GNU General Public License."),
    ("gpl", "Under the terms of the GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "Under the terms of the GNU Free Documentation License"),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("epl", "Under the terms of the Eclipse Public License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("reserved", "All rights reserved."),
    ("reserved", "No part of this publication may be reproduced"),
)
