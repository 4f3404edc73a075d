"""Given names and titles by which people's names are recognised in English, German, French, Spanish and Russian text.

Names that are mostly ordinary words, such as Will, Grace or Rose, are left out.
"""

#: Common given names by script and gender, each name in one list only.
GIVEN_NAMES = {
    "latin female": """
        Mary Linda Susan Karen Emily Laura Julia Sophie Claire Maria Carmen Ingrid Abigail Adriana Agnes Alexandra Alexis Alice Alicia
        Alina Alison Allison Amanda Amber Amelia Amélie Amy Ana Anaïs Andrea Angela Angelika Angélique Anika Anita Anja Anke Ann Anna
        Anne Annette Annika Antonia Antje Ashley Astrid Audrey Aurélie Ava Barbara Beatrice Beatriz Beate Begoña Bernadette Bettina Betty
        Beverly Bianca Birgit Birgitta Blanca Brenda Brigitte Brittany Camila Camille Carla Carlotta Carol Caroline Carolyn Catherine
        Cécile Céline Chantal Charlotte Cheryl Chloe Chloé Christa Christina Christine Clara Claudia Concepción Consuelo Corinna Corinne
        Cristina Cynthia Dagmar Danielle Deborah Debra Delphine Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Edith Elena
        Eleanor Élise Elise Elisa Elisabeth Elizabeth Elke Ella Élodie Ellen Elsa Emma Erika Esther Estelle Eva Evelyn Fabienne Fátima Felicitas
        Fernanda Fiona Florence Franziska Françoise Friederike Gabriela Gabriele Gabrielle Geneviève Gerda Gisela Gloria Greta Gudrun
        Hanna Hannah Hannelore Heather Heidi Heike Helen Helena Helene Hélène Helga Henriette Hildegard Ilse Inés Ines Inge Irene Irina Irma
        Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jeanne Jennifer Jessica Jimena Joan Joanna Johanna Josefina
        Joséphine Joyce Juana Judith Judy Julie Juliette Jutta Karin Karina Karla Katharina Katherine Kathleen Kathrin Kathryn Katja Katrin
        Kayla Kelly Kerstin Kimberly Kirsten Lara Lauren Lea Léa Lena Leonie Leticia Lieselotte Lisa Lorena Louise Lucía Lucie Lucy Luisa Luise Lydia
        Madeleine Madison Magdalena Manon Manuela Margaret Margarita Margarete Margot Marguerite Mariana Marianne Marie Marilyn Marina Marine
        Marion Marisol Marlene Marta Martha Martina Martine Mathilde Megan Melanie Mélanie Melissa Mercedes Mia Michelle Miriam Mónica Monica Monika
        Monique Montserrat Nadine Nadja Nancy Natalia Natalie Nathalie Nicole Nina Noelia Nora Nuria Odile Olivia Pamela Patricia Paula
        Pauline Petra Pilar Rachel Raquel Rebecca Regina Renate Rita Roberta Rocío Rosa Rosario Ruth Sabine Sabrina Samantha Sandra Sara
        Sarah Sharon Sheila Shirley Sigrid Silke Silvia Simone Sofía Sofia Solange Sonia Sonja Sophia Stefanie Stephanie Stéphanie Susana Susanne
        Suzanne Svenja Sylvie Sylvia Tanja Tamara Tatjana Teresa Theresa Thérèse Tiffany Tina Ulrike Ursula Ute Valentina Valérie Valeria Vanessa
        Vera Verónica Veronica Veronika Véronique Victoria Virginia Virginie Waltraud Wendy Wiebke Ximena Yolanda Yvette Yvonne Zoe Zoé
    """.split(),
    "latin male": """
        John James Robert David Michael Thomas Peter Hans Pierre Carlos Pablo Klaus Aaron Adam Adolfo Adrian Adrián Alain Alan Albert Alberto
        Alejandro Alex Alexander Alexandre Alfonso Alfred Alfredo Álvaro Andreas Andrés Andrew André Ángel Anthony Antoine Antonio Armando
        Arne Arnaud Arthur Arturo Augustin Axel Baptiste Bastien Benjamin Benoît Bernard Bernd Bernhard Bertrand Björn Bradley Brandon Brian
        Bruce Bruno Bryan Carl Cédric César Charles Christian Christoph Christophe Christopher Clemens Clément Cristian Craig Damien Daniel
        Dennis Detlef Didier Diego Dieter Dietmar Dirk Dominik Dominique Donald Douglas Dylan Eberhard Eduardo Edward Emil Emilio Emmanuel Enrique
        Eric Éric Erich Erik Ernesto Ernst Esteban Ethan Étienne Eugene Fabian Fabien Federico Felipe Felix Félix Ferdinand Fernando Florian
        Francis Francisco François Frank Franz Frédéric Frederick Friedrich Fritz Gabriel Gareth Gary Georg George Georges Gerald Gérard Gerardo
        Gerhard Gert Gilles Gonzalo Gregor Gregory Grégoire Guillaume Guillermo Günter Günther Gustav Gustavo Guy Harald Harold Hartmut Hector Héctor
        Heiko Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Holger Horst Hubert Hugo Ian Ignacio Isaac Ivan Iván Jacob Jacques
        Jaime Jakob Jan Jason Javier Jean Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Joachim Joaquín Jochen Joe Joël Johann Johannes Jonas
        Jonathan Jordan Jörg Jorge José Josef Joseph Joshua Juan Jules Julian Julián Julien Julio Jürgen Justin Kai Karl Keith Kenneth Kevin Konrad Kurt
        Kyle Larry Lars Laurent Lawrence Leon Léon Leonard Leonardo Leopold Logan Loïc Lorenzo Lothar Louis Luc Lucas Ludwig Luis Lukas Lutz Manfred Manuel
        Marc Marcel Marco Marcos Mario Markus Martin Martín Mateo Mathias Mathieu Matthew Matthias Matthieu Maurice Mauricio Max Maximilian Maxime
        Miguel Moritz Nathan Nicholas Nicolas Nicolás Niklas Nils Noah Norbert Olaf Oliver Olivier Omar Óscar Oscar Oskar Otto Pascal
        Patrice Patrick Paul Pedro Philip Philipp Philippe Rafael Rainer Ralf Ralph Ramón Raphaël Raúl Raymond Reinhard René Ricardo Richard
        Roberto Rodrigo Roger Roland Rolf Roman Ronald Rubén Rüdiger Rudolf Russell Ryan Salvador Samuel Santiago Scott Sean Sebastian
        Sebastián Sébastien Sergio Siegfried Simon Stefan Stéphane Stephen Steven Sven Sylvain Terry Théo Theodor Thierry Thorsten Tim Timothy
        Tobias Tomás Torsten Travis Tyler Udo Ulrich Uwe Valentin Vicente Victor Víctor Vincent Volker Walter Werner Wilhelm William Wolfgang
        Xavier Yannick Yves Zachary
    """.split(),
    "cyrillic female": """
        Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана Александра Алина Алиса Алла Анастасия Ангелина Антонина Валентина Валерия Варвара
        Вера Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елизавета Жанна Зинаида Зоя Инна Карина Кира Ксения Лариса Лидия Любовь
        Людмила Маргарита Марина Надежда Наталия Нина Оксана Полина Раиса Римма Софья София Тамара Ульяна Юлия Яна
    """.split(),
    "cyrillic male": """
        Иван Сергей Дмитрий Алексей Михаил Николай Владимир Павел Александр Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин
        Валерий Василий Виктор Виталий Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл
        Константин Лев Леонид Максим Матвей Никита Олег Пётр Роман Руслан Семён Станислав Степан Тимофей Фёдор Эдуард Юрий Яков Ярослав
    """.split(),
}
TITLES = """
    Mr Mrs Ms Miss Mx Dr Prof Professor Sir Madam Rev Herr Herrn Frau Monsieur monsieur Madame madame Mademoiselle mademoiselle Mme Mlle
    Señor señor Señora señora Señorita señorita Sr Sra Srta Dra Don Doña don doña Господин господин Госпожа госпожа
""".split()
#: Small words within a name.
PARTICLES = "von van der den de del la las los du di da zu zum y e".split()
#: Words of two letters or more that no name goes on with, though they may follow one in capitals.
ORDINARY = """
    An The And Or But If In On At Of To For From By With As Is Was Are Were Has Had Have Will Would Can He She It We You They His Her Our Their This
    That These Those There Then When Who What Where Why How Not No Yes Please Thanks Der Die Das Den Dem Des Ein Eine Und Oder Aber Ist War Hat Er Sie Es
    Wir Ihr Ich Im Am Mit Von Zu Auf Für Bei Nicht Wenn Le La Les Un Une Et Ou Mais Est Il Elle Nous Vous Ils Elles Je Dans Sur Avec Pour Par Ce Cette
    El Los Las Una Pero Es En Con Por Para Su Que No Si На Не Он Она Они Мы Вы Но По Это Как
""".split()
