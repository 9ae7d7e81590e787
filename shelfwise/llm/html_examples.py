"""Labelled pages for the block classifier: each page with the texts of its main blocks.

The pages are made up.  They cover the usual layouts: a marked article, a plain column of
paragraphs beside a sidebar, short news items, reader comments, notices and link lists, and
pages whose elements have no telling names, where only the texts and their neighbours tell.
"""

EXAMPLES: list[tuple[str, list[str]]] = [
    ("""<body><header><div>The Daily Tide</div><p>News since the last flood</p></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li><li><a href="/s">Sport</a></li></ul></nav>
<div class="ad">Buy two kettles and get one free this week only</div>
<article><h1>Harbour reopens</h1><p>Ships returned to the harbour on Monday after three weeks of repairs to the
outer wall.</p><p>Finally.</p><p>See the <a href="/m">map of berths</a> for details.</p><ul><li>Berth one</li></ul></article>
<footer><p>Copyright The Daily Tide. All rights reserved by the publisher and its partners.</p></footer></body>""",
     ["Harbour reopens", "Ships returned to the harbour on Monday after three weeks of repairs to the outer wall.", "Finally.",
      "See the map of berths for details.", "Berth one"]),
    ("""<body><div id="menu"><a href="/">Start</a> <a href="/a">About</a></div><div class="cookie-notice"><p>We use small files to
remember your choices and to count our visitors. Read more in our policy.</p></div>
<div class="content"><h1>How to prune an old apple tree</h1><p>Begin in late winter, when the tree is at rest and its shape can
be seen, and take out dead wood first.</p><p>Then open the crown so that light reaches every branch, but never remove more than a
third of it in one year.</p></div>
<div class="sidebar"><h3>Popular</h3><p>Ten roses that thrive in the shade and ask for very little care</p></div>
<div class="footer">Written with care by the garden club, which meets on Tuesdays</div></body>""",
     ["How to prune an old apple tree",
      "Begin in late winter, when the tree is at rest and its shape can be seen, and take out dead wood first.",
      "Then open the crown so that light reaches every branch, but never remove more than a third of it in one year."]),
    ("""<body><main><article><header><h1>Night trains are back</h1></header><p>Two new lines start in spring and will link the
coast with the mountains every night.</p><div class="share"><a href="/x">Share this</a></div>
<section class="comments"><h2>Comments</h2><p>I took the old line as a child and would love to ride it with my own children
again.</p><p>Too dear for me.</p></section></article><aside><p>More about railways in our weekly letter to readers</p></aside></main>
<form><p>Enter your address to receive our letter</p><label>Address</label></form></body>""",
     ["Night trains are back", "Two new lines start in spring and will link the coast with the mountains every night."]),
    ("""<body><table><tr><td><a href="/1">One</a></td><td><a href="/2">Two</a></td><td><a href="/3">Three</a></td></tr></table>
<p>The old mill stands where the river bends, and its wheel still turns on market days for those who come to look.</p>
<p>It was built by two brothers who had never seen a mill, from a drawing that a passing miller left as payment.</p>
<p>The drawing hangs by the door today and visitors are asked to find the mistake in it before they leave the house.</p>
<p><a href="/p">Previous page</a></p><p><a href="/n">Next page</a></p><p><a href="/c">Contact us</a></p></body>""",
     ["The old mill stands where the river bends, and its wheel still turns on market days for those who come to look.",
      "It was built by two brothers who had never seen a mill, from a drawing that a passing miller left as payment.",
      "The drawing hangs by the door today and visitors are asked to find the mistake in it before they leave the house."]),
    ("""<body><div class="banner">Sale ends tonight</div><main><h2>Opening hours</h2><p>Daily.</p><p>Closed in August.</p>
<p>The pool may close early in a storm; the flag on the roof then shows red.</p></main>
<div id="related"><p>Three lakes near the town where you can swim for free all summer</p></div>
<footer><a href="/i">Imprint</a></footer></body>""",
     ["Opening hours", "Daily.", "Closed in August.", "The pool may close early in a storm; the flag on the roof then shows red."]),
    ("""<body><div class="site-header"><p>The reading room of the coastal library, open to everyone who likes quiet places, good light and
the sound of the sea behind thick old windows.</p></div><div class="post"><h1>On reading aloud</h1><p>Reading aloud slows the eye down to the speed
of the voice, and many a sentence that looked sound on paper turns out to limp when it has to be spoken.</p><p>Try it.</p><p>Take a page that you
know well, stand up, and read it to the far wall of the room as if somebody there had asked you for it.</p></div>
<div id="comments"><p>I have read aloud to my class for thirty years, and the children who cannot sit still for anything else will sit still for a story
that is read to them slowly.</p><p>Lovely piece, thank you, though I would add that some books were never meant for the ear and are better left alone with
the eye in the evening.</p></div><aside><p>The library looks for volunteers who can spare two hours a week to sort returned books, mend torn pages and help
visitors find what they came for.</p></aside><div class="advert"><p>Our new lamp turns any corner into a reading corner, with warm light that spares your eyes
and a switch that you will find in the dark.</p></div><footer><p>This site is run by the friends of the coastal library, a registered charity; texts may be copied
for private use if the source is named beside them.</p></footer></body>""",
     ["On reading aloud",
      "Reading aloud slows the eye down to the speed of the voice, and many a sentence that looked sound on paper turns out to limp when it has to be "
      "spoken.", "Try it.",
      "Take a page that you know well, stand up, and read it to the far wall of the room as if somebody there had asked you for it."]),
    ("""<body><nav><a href="/">Home</a></nav><article><h1>Low tide at noon</h1><p>The sandbank can be reached on foot for two hours.</p>
<p>Mind the clock.""", ["Low tide at noon", "The sandbank can be reached on foot for two hours.", "Mind the clock."]),
    ("""<body class="has-sidebar"><div>The Harbour Post</div><div>Since the year of the flood</div><div><h1>A bridge for the islands</h1>
<p>The council has agreed to build a bridge between the two islands, after forty years in which the ferry was the only way across.</p>
<p>Work begins in May.</p><p>Until the bridge opens, the ferry will run every hour instead of every second one, and on market days it will
carry goods for nothing.</p><p>What happens to the ferry afterwards is open; its captain has offered to buy it for a single coin and to
paint it green.</p></div><div>All rights reserved</div><div>Printed on the mainland</div></body>""",
     ["A bridge for the islands",
      "The council has agreed to build a bridge between the two islands, after forty years in which the ferry was the only way across.",
      "Work begins in May.",
      "Until the bridge opens, the ferry will run every hour instead of every second one, and on market days it will carry goods for nothing.",
      "What happens to the ferry afterwards is open; its captain has offered to buy it for a single coin and to paint it green."]),
    ("""<table><tr><td>Welcome, guest</td><td>Text size</td></tr><tr><td><h2>Bread without kneading</h2><div>Stir flour, water, salt and a
little yeast together in the evening and leave the bowl covered on the table until the next morning.</div><div>Wait.</div><div>Heat a heavy
pot in the oven, turn the soft dough into it without much care, and bake it under the lid for half an hour and without it for ten minutes
more.</div></td></tr><tr><td>Last changed on Friday</td></tr><tr><td>Seen four hundred times</td></tr></table>""",
     ["Bread without kneading",
      "Stir flour, water, salt and a little yeast together in the evening and leave the bowl covered on the table until the next morning.", "Wait.",
      "Heat a heavy pot in the oven, turn the soft dough into it without much care, and bake it under the lid for half an hour and without it for "
      "ten minutes more."]),
    ("<p>Only a line.</p>", ["Only a line."]),
]
