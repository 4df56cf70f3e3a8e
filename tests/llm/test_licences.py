"""Licence notices, wrapped as they are in files."""

from tidewater.llm import licences

MIT = '''MIT License

Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.
'''
BSD2 = ''' * Copyright (c) 2019, Jane Doe
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
'''
BSD3 = BSD2 + ''' * 3. Neither the name of the copyright holder nor the names of its
 *    contributors may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
'''
ISC = '''Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
'''
GPL = '''# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# See the GNU General Public License for more details.
'''
APACHE = '''// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//
//     http://www.apache.org/licenses/LICENSE-2.0
//
// Unless required by applicable law or agreed to in writing, software
// distributed under the License is distributed on an "AS IS" BASIS,
'''


def test_wrapped_notices_and_spdx_lines(spark):
    cases = [
        (MIT, ["MIT"]), (BSD2, ["BSD-2-Clause", "All-Rights-Reserved"]), (BSD3, ["BSD-3-Clause", "All-Rights-Reserved"]),
        (ISC, ["ISC"]), (GPL, ["GPL-3.0"]), (GPL.replace("# ", "dnl ").replace("#\n", "dnl\n"), ["GPL-3.0"]), (APACHE, ["Apache-2.0"]),
        (MIT.replace("\n", "\r\n"), ["MIT"]),
        ("Released under the MIT license\nParts under the BSD license\nAll rights reserved\nMore", ["MIT", "BSD", "All-Rights-Reserved"]),
        ("Copyright 2020 Jane Doe\nLicensed under the Apache License 2.0", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */\nint x;", ["GPL-2.0", "MIT"]),
        ("# SPDX-License-Identifier: Zlib\nimport os", ["Zlib"]),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(df).collect()}
    assert {i: r.licences for i, r in found.items()} == {i: want for i, (_, want) in enumerate(cases)}
    assert found[6].sentences == ["ApacheRef", "ApacheUse", "ApacheCopy", "AsIsApache"]
