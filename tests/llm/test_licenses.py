"""Licences in whole notices as they stand in files: wrapped, below a title and a copyright line."""

from vigil.llm.licenses import find_licenses

MIT = """MIT License

Copyright (c) 2020 Some Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""

GPL = """    One line to give the program's name and a brief idea of what it does
    Copyright (C) 2020  Some Name

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful."""

BSD = """Copyright (c) 2020, Some Name
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

APACHE = """   Copyright 2020 Some Name

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License."""


def test_whole_notices(spark):
    cases = [(MIT, ["MIT"]), (GPL, ["GPL-3.0-or-later"]), (BSD, ["BSD-2-Clause"]), (BSD + BSD_NAMES, ["BSD-3-Clause"]),
             (APACHE, ["Apache-2.0"]), (MIT.replace("\n\n", "\n"), ["MIT"]), (MIT.replace("\n", "\r\n"), ["MIT"]),
             ("It is not released under the MIT License.", [])]
    cases += [("/*\n" + "\n".join(f" * {line}" for line in text.split("\n")) + "\n */", found) for text, found in cases]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {row["doc_id"]: row["licenses"] for row in find_licenses(table).collect()}
    assert got == {i: found for i, (_, found) in enumerate(cases)}


GPL_TWO = GPL.replace("free software:", "free software;").replace("Foundation, either version 3", "Foundation; either version 2")
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def test_short_statements_and_other_notices(spark):
    cases = [("This project is licensed under the MIT License.", ["MIT"]), (GPL_TWO, ["GPL-2.0-or-later"]), (MPL, ["MPL-2.0"]),
             ("This file is licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
             ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]), ("# SPDX-License-Identifier: MIT", ["MIT"]),
             ("This library is not licensed under the MIT License.", []), ("SPDX-License-Identifier: Other-1.0", []),
             ("Licensed under the MIT License.\nDistributed under the BSD 3-Clause License", ["MIT", "BSD-3-Clause"]),
             (None, []), ("", [])]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {row["doc_id"]: row["licenses"] for row in find_licenses(table).collect()}
    assert got == {i: found for i, (_, found) in enumerate(cases)}
