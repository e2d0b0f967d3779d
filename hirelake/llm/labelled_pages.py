"""Small made-up web pages whose text blocks carry labels, to train the block classifier.

A block that begins with ``+`` belongs to the article, one that begins with ``-`` does not.
"""

PAGES = (
    """<html><head><title>River walk reopens</title></head><body><nav><ul><li><a href="/">-Home</a></li><li><a href="/n">-News</a></li>
    <li><a href="/s">-Sport</a></li></ul></nav><div class="ad">-Save on new boots this week.</div><article><h1>+River walk reopens</h1>
    <p>+The river walk opened again on Monday after four months of work on its banks, and the first visitors came at dawn.</p><p>+It rained.</p>
    <p>+Workers had raised the path by a metre, so that floods like those of last winter should no longer reach it, said the town.</p>
    <p>+More soon.</p></article><footer>-&copy; Town News &middot; All rights reserved by the publisher and its partners</footer></body></html>""",
    """<body><header><a href="/">-Garden Notes</a><p>-Tips for every season of the year</p></header><main><h1>+Pruning apples</h1>
    <p>+Prune in late winter, while the tree sleeps. Take out dead wood first and then whatever crosses.</p><ul><li>+Sharp saw</li><li>+Ladder</li></ul>
    <p>+Ask a <a href="/f">friend</a> to hold the ladder.</p></main><aside><h3>-Popular</h3><ul><li><a href="/1">-Ten roses that grow in shade</a></li>
    <li><a href="/2">-How to store bulbs</a></li></ul></aside><section class="comments"><h3>-Comments</h3>
    <article><p>-I have always pruned in autumn and my trees give more fruit than anybody else's in the whole street, so I doubt this advice.</p></article>
    <p>-Thanks!</p></section><footer><p>-Contact us</p></footer></body>""",
    """<body><div id="menu"><a href="/a">-Start</a> <a href="/b">-Archive</a></div><div class="cookie-notice"><p>-We use cookies to
    measure how our pages are read and to show you adverts that may interest you more than others do.</p></div><div class="content"><h2>+A walk in fog</h2>
    <p>+Fog hid the harbour until noon. Two boats left all the same, and their bells were heard for an hour.</p><blockquote>+Nobody saw them go.</blockquote>
    <div class="share"><a href="/t">-Share this</a></div><p>+They came back at night.</p></div>
    <form><label>-Your address</label><p>-Get our letter every week and never miss a story from the harbour</p></form><div class="footer">-Imprint</div></body>""",
    """<body><p><a href="/">-Home</a> <a href="/all">-All posts</a> <a href="/me">-About</a></p><h1>+Bread without kneading</h1>
    <p>+Mix flour, water, salt and a little yeast in the evening, cover the bowl, and let it stand in the kitchen until the next day.</p>
    <p>+Fold the dough twice, heat the oven with the pot inside, and bake for forty minutes with the lid on and ten minutes without.</p>
    <p>+Let the loaf cool before you cut it, however hard that may be, because the crumb sets only as the steam leaves it.</p>
    <p><a href="/1">-Older post</a> <a href="/2">-Newer post</a></p><p><a href="/i">-Imprint</a></p></body>""",
    """<body><div class="sidebar"><p>-Our editors pick three books a month, and readers of this page can order them at a lower price.</p></div>
    <div class="post"><header><h1>+The last tram</h1><p>+By our reporter</p></header><p>+The last tram left at one.</p><p>+Its driver had worked on the line for thirty
    years and rang the bell at every stop, although nobody was waiting there.</p><table><tr><td>+Length</td><td>+9 km</td></tr></table></div>
    <div class="related"><h4>-Read next</h4><a href="/x">-The first bus</a></div><div role="contentinfo">-Published by the city desk</div></body>""",
    """<body><table><tr><td><a href="/1">-One</a></td><td><a href="/2">-Two</a></td><td><a href="/3">-Three</a></td></tr></table>
    <p>+When the lake froze in February the whole village walked across it, with sledges, dogs and a brass band that played all the way.</p>
    <p>+Old people said that this had happened twice before, in the years when they were small, and never since the dam was built upstream.</p>
    <p>+In the evening somebody lit a fire on the ice, and it burned until the moon had set and the last of the walkers had gone home.</p>
    <p><a href="/c">-Contact</a> <a href="/p">-Privacy</a></p></body>""",
    """<body><nav><a href="/">-Front page</a></nav><p class="notice">-This page moved here from our old address in the spring of the year before last.</p>
    <article><p>+Short news.</p><p>+Rain.</p><p>+Wind from the west, and later from the north.</p></article><p>-Terms of use</p>
    <div class="ads"><p>-A new car for less than you think: come and try one at a dealer near you today, or order a visit at home.</p></div></body>""",
    """<body><header><h2>-Science daily</h2></header><main><article><p>+A comet will be seen low in the east before sunrise.</p>
    <p>+<a href="/m">A map of its path</a></p><p>+Bring a blanket.</p></article></main><aside><p>-Text of the week: how a telescope is made,
    told in twelve pictures and with very few words, for children and for all who like to build things.</p></aside><footer><ul><li>-Jobs</li></ul></footer></body>""",
    """<body><div id="page" class="site has-sidebar"><h1>+Ferry to the islands</h1><p>+The ferry sails twice a day in summer and once in winter, and it
    takes bicycles, dogs and small boats for a few coins more.</p><p>+Be early.</p><p>+On the way it calls at the old lighthouse, where the keeper's house is
    now an inn with six rooms and a view of both shores.</p><p>+The last boat back leaves at six, and whoever misses it spends the night on the island.</p>
    <div class="sidebar"><p>-Book a room in town for less than you would pay at the door.</p></div></div><footer>-Harbour office</footer></body>""",
    """<body><div class="layout header-fixed"><nav><a href="/">-Start</a></nav><h2>+Mending a chair</h2><p>+Take the loose leg out, scrape off the old glue and
    try whether it still fits without force.</p><p>+Glue it.</p><p>+Then tie a cord around all four legs, twist it tight with a stick, and leave the chair alone for a
    day and a night.</p><p>+A chair that was mended in this way holds for another twenty years, if nobody rocks on it.</p>
    <div class="newsletter"><p>-Have our best advice sent to you on the first of each month.</p></div></div></body>""",
    """<body><div class="wrap with-sidebar"><main><h1>+Snow in May</h1><p>+Snow fell on the hills last night, for the first time in May since anybody has kept a record
    of it.</p><p>+Sheep were brought down.</p><p>+By noon it had melted.</p></main><div class="widget"><p>-See the pictures that our readers took.</p></div></div></body>""",
    # Pages that name none of their parts: only words, links and neighbours tell the article.
    """<body><div><a href="/">-Valley Post</a></div><div>-We store small files on your device to remember what you like. By reading on you agree to this.</div>
    <div><a href="/t">-Town</a></div><div><a href="/s">-Sport</a></div><div>+The mill wheel turns again</div><div>+After forty years of silence the wheel of the old mill turned again
    on Saturday, pushed by nothing but the water of the brook that had been led back into its bed.</div><div>+Children cheered.</div><div>+The miller's granddaughter pulled the
    lever herself, and the first flour was handed out in paper bags to everybody who had come to see it.</div><div><a href="/1">-Bridge closed until the end of March</a></div>
    <div><a href="/2">-Choir looks for two more tenors</a></div><div><a href="/3">-Why the market moved to Thursday</a></div><div>-(c) Valley Post, all rights reserved</div></body>""",
    """<body><div><div><a href="/a">-Home</a></div><div><a href="/b">-Recipes</a></div><div><a href="/c">-Letters</a></div></div><div><div>+Plum jam</div><div>+Stone two kilos of ripe plums,
    cover them with one kilo of sugar, and leave them in a cool place overnight so that the juice runs out.</div><div>+Stir now and then.</div><div>+Boil the fruit for an hour on a low flame, skim it,
    and fill it hot into clean jars that you close at once and turn upside down.</div><div>+It keeps for two years.</div></div><div><div><a href="/j1">-Pear jam with ginger and lemon</a></div>
    <div><a href="/j2">-Seven things to do with too many plums when all of your jars are full</a></div></div><div>-Copyright 2019 by the kitchen table club</div><div>-This site uses cookies to count its readers and to keep you signed in.</div></body>""",
    """<body><div>-Cookies help us to show pages the way you want them. You can refuse them in your browser at any time.</div><div><a href="/x">-Contents</a></div><div><a href="/y">-Search</a></div>
    <div>+How swifts sleep</div><div>+Swifts sleep on the wing: they climb at dusk to a height of two kilometres or more and glide down slowly with one half of the brain awake.</div><div>+Nobody knew this
    until a pilot met a flock at night, far above the clouds, that did not move out of his way.</div><div>+They land only to breed.</div><div>+Young birds leave the nest in July and may not touch
    the ground again for three whole years, in which they cross the desert six times.</div><div><a href="/z1">-Owls that hunt by day and sleep in the barns of the upper valley</a></div><div><a href="/z2">-A year in the life of a wren</a></div>
    <div>-Copyright by the bird friends of the lower valley</div></body>""",
    """<body><div><a href="/h">-Home</a></div><div><a href="/w">-Weather</a></div><div>+Ice on the canal</div><div>+Thick ice has covered the canal since Tuesday, and the lock keepers have put away their
    poles and sit by the stove until a thaw comes from the west.</div><div>+No barge moves.</div><div>+In the harbour basin the skippers have strung lamps between their masts, and in the evenings people skate
    below them to the music of an old radio.</div><div><a href="/n1">-Lock fees rise in spring</a></div><div><a href="/n2">-New ferry for the upper lake</a></div><div><a href="/n3">-Skates for hire at the pier</a></div>
    <div>-All rights reserved. No part may be copied.</div></body>""",
    # Pages that end with the article.
    """<body><div><a href="/">-Notes</a></div><h1>+On buttons</h1><p>+A coat needs five buttons, and the lowest one should never be closed, or so my tailor says.</p><p>+He may be right.</p></body>""",
    """<article><p>+Two lines came by telegraph this morning.</p><p>+The pass is open, and the post will leave on Sunday with the first sledge.</p></article>""",
    """<p>+The well is dry.</p>""",
    """<main><h1>+Minutes</h1><ul><li>+The roof will be mended in June.</li><li>+Nobody objected.</li></ul></main>""",
    """<div>+The night train</div><div>+It leaves at ten and has one sleeping car, whose guard makes tea for whoever is still awake at the border.</div><div>+Bring your own cup, for he has only three.</div>""",
    # Articles with whole lines of links.
    """<article><h1>+The dyke report</h1><p>+The commission has looked at all nine kilometres of the dyke and found it sound but for one stretch.</p>
    <p>+<a href="/r">The whole report of the commission with maps and tables of the nine kilometres and of all eleven sluices</a></p><p>+Work on that stretch begins in autumn, when the birds have left, and should end before the first storms.</p>
    <p>+<a href="/m">Minutes of the last meeting of the commission in the old town hall</a></p><p>+The town pays.</p><p>+Whoever has questions may bring them to the next meeting, on the first Monday of the month.</p></article>""",
    """<main><p>+Three letters reached us this week, and we print them as they came.</p><p>+<a href="/l">To the editor, on the noise of the bells at night and on those who pull their ropes before dawn</a></p><p>+I sleep well, and so does my dog, since we moved
    away from the church and into the house by the railway line.</p></main><div><a href="/o">-Older letters</a></div>""",
)
